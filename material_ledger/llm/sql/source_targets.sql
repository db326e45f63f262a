-- Each document's size, and its source's share of the standard mix. A source's words per unit of
-- weight rise to the highest level that capping the smallest sources leaves for the others.
WITH sized AS (
    SELECT doc_id, source,
           len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT (2 * sum(source_size) OVER uncapped - sum(source_size) OVER () / 2)
           / sum(weight) OVER uncapped AS level
    FROM sources
    WINDOW uncapped AS (ORDER BY source_size / weight DESC ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size,
       least(2 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
