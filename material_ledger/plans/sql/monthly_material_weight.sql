SELECT country_code, material, make_date(2025, month, 1) AS month_start,
       coalesce(sum(weight), 0) / 100000 AS weight_kg,
       sum(coalesce(sum(weight), 0)) OVER (PARTITION BY country_code, material ORDER BY month)
           / 100000 AS year_to_date_kg
FROM (SELECT DISTINCT country_code, material FROM matched_lines)
CROSS JOIN range(1, 13) AS months(month)
LEFT JOIN (SELECT *, month(date_date) AS month FROM fact_weights WHERE year(date_date) = 2025)
    USING (country_code, material, month)
GROUP BY country_code, material, month
