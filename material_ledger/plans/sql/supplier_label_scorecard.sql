SELECT preferred_supplier_name, count(DISTINCT article_id) AS article_count,
       count(DISTINCT article_id) FILTER (coalesce(composition_label, '') = '') AS no_label,
       count(DISTINCT article_id) FILTER (composition_label <> '' AND NOT is_matched) AS unreadable,
       count(DISTINCT article_id) FILTER (percentage_sum <> 100) AS incomplete,
       count(DISTINCT article_id) FILTER (percentage_sum = 100) AS complete,
       count(DISTINCT article_id) FILTER (grams <= 0) AS no_weight,
       sum(gross_grams) / 1000 AS gross_kg,
       sum(if(percentage_sum = 100, gross_grams, 0)) / 1000 AS complete_kg
FROM base SEMI JOIN articles USING (article_id)
GROUP BY preferred_supplier_name
