SELECT property_text, ascii_fold(lowered) AS normalized, row_count
FROM (
    SELECT property_text, count(*) AS row_count,
           lower(regexp_replace(
               property_text,
               '^[\t-\r\x1c-\x20\x85\p{Z}]+|[\t-\r\x1c-\x20\x85\p{Z}]+$', '', 'g')) AS lowered
    FROM article_properties
    WHERE property_text IS NOT NULL
    GROUP BY property_text
)
