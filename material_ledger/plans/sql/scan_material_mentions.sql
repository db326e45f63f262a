WITH padded AS (
    SELECT property_text,
           regexp_replace(' ' || lower(ascii_fold(property_text)) || ' ', '[^a-z]+', ' ', 'g')
               AS words
    FROM (SELECT DISTINCT property_text FROM article_properties WHERE property_text IS NOT NULL)
),
mentions AS (
    SELECT DISTINCT property_text, material
    FROM padded JOIN lexicon ON is_known AND contains(words, ' ' || term || ' ')
)
SELECT article_id, material, count(DISTINCT property_text) AS text_count,
       bool_or(percentage IS NOT NULL) AS in_label
FROM article_properties
JOIN mentions USING (property_text)
LEFT JOIN mixes USING (article_id, material)
WHERE article_id IS NOT NULL
GROUP BY ALL
