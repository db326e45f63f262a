SELECT business_model_desc, country_code, material,
       count(DISTINCT article_id) AS article_count, sum(weight) / 100000 AS weight_kg
FROM all_lines
WHERE is_listed
GROUP BY ALL
