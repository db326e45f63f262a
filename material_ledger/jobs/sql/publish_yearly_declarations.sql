SELECT year(date_date)::INT AS report_year, article_id, country_code, material,
       sum(units)::BIGINT AS net_despatch_qty,
       sign(sum(weight)) * ((abs(sum(weight)) + 500) // 1000) / 100 AS total_weight
FROM fact_weights
WHERE year(date_date) IN (2024, 2025)
GROUP BY ALL
