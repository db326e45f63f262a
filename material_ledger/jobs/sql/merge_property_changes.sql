WITH winners AS (
    FROM property_changes
    QUALIFY row_number() OVER (
        PARTITION BY article_id, property_code ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT article_id, property_code, property_desc, property_text, change_id
FROM winners WHERE change_type <> 'delete'
UNION ALL
SELECT article_id, property_code, property_desc, property_text, NULL
FROM article_properties ANTI JOIN winners USING (article_id, property_code)
