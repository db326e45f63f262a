-- Each document's tokens, and its score under the word counts of the training documents.
-- DuckDB lacks CRC-32, so it expects a function fold(id): that of the id as text, modulo 5.
WITH tokens AS (
    SELECT doc_id, fold(doc_id) = 1 AS held_out,
           unnest(regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') || ['']) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT sum(seen)::BIGINT AS train_tokens, count(*) AS words FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       fsum(log10((coalesce(seen, 0) + 0.5) / (train_tokens + 0.5 * (words + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
