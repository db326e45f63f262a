SELECT article_id, country_code, report, fact_rows, first_date, last_date, last_loaded_at,
       coalesce(label_rows, 0) AS label_rows, source_label, article_gross_weight_num,
       net_despatch_qty, sum(hundredths) / 100 AS total_weight
FROM declared_lines
JOIN (
    SELECT article_id, country_code, count(*) AS fact_rows, min(date_date) AS first_date,
           max(date_date) AS last_date, max(loaded_at) AS last_loaded_at
    FROM facts GROUP BY ALL
) USING (article_id, country_code)
LEFT JOIN (
    SELECT article_id, count(*) AS label_rows,
           min(property_text) FILTER (replace(lower(property_text), '.', '') = composition_label)
               AS source_label
    FROM article_properties JOIN article_labels USING (article_id)
    WHERE property_code = 'Y02' GROUP BY ALL
) USING (article_id)
GROUP BY ALL
