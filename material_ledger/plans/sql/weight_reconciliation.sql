SELECT country_code, bucket, count(*) AS base_rows,
       sum(net_despatch_qty)::BIGINT AS net_despatch_qty, sum(gross_grams) / 1000 AS gross_kg,
       sum(gross_grams * CASE bucket
           WHEN 'unmatched' THEN 100 WHEN 'matched_private_label' THEN percentage_sum ELSE 0
       END) / 100000 AS declared_kg
FROM (
    SELECT *, CASE
        WHEN grams IS NULL THEN 'unknown_article'
        WHEN NOT category_listed THEN 'category_not_listed'
        WHEN NOT supplier_listed THEN 'supplier_not_listed'
        WHEN NOT is_matched THEN 'unmatched'
        WHEN is_private_label THEN 'matched_private_label'
        ELSE 'matched_other_model'
    END AS bucket
    FROM base
)
GROUP BY country_code, bucket
