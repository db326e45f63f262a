WITH candidates AS (
    SELECT article_id, 1 AS choice, 'composition' AS label_source, composition_label AS text
    FROM materials
    UNION ALL SELECT article_id, 2, 'general', general_material FROM materials
    UNION ALL SELECT article_id, 3, 'other', unnest(others) FROM materials
),
chosen AS (
    FROM candidates SEMI JOIN text_mixes USING (text)
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY choice, text) = 1
)
SELECT article_id, country_code, material, label_source, net_despatch_qty,
       sign(weight) * ((abs(weight) + 500) // 1000) / 100 AS total_weight
FROM (
    SELECT *, percentage * grams * net_despatch_qty AS weight
    FROM quantities
    JOIN declarable USING (article_id)
    JOIN chosen USING (article_id)
    JOIN text_mixes USING (text)
)
