SELECT article_id, country_code,
       (row_number() OVER (PARTITION BY article_id, country_code ORDER BY part_index) - 1)::INT
           AS component_index,
       material, percentage::DOUBLE AS percentage,
       percentage * gross_grams / 100000 AS material_weight_kg
FROM base JOIN parts USING (article_id)
WHERE is_private_label AND is_known
