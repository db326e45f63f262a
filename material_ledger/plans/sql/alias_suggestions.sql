SELECT t.term, known.term AS spelling, levenshtein(t.term, known.term)::INT AS distance,
       known.material, article_count
FROM terms t, lexicon known
WHERE NOT t.is_known AND known.is_known AND distance <= 2 AND distance <= length(t.term) / 3
QUALIFY row_number() OVER (PARTITION BY t.term ORDER BY distance, spelling) = 1
