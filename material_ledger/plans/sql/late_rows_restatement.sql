WITH versions AS (
    SELECT country_code, material, article_id,
           sum(units) AS units_now, sum(weight) AS weight_now,
           sum(units) FILTER (loaded_at < '2026-01-05') AS units_filed,
           sum(if(loaded_at < '2026-01-05', weight, 0)) AS weight_filed,
           sign(weight_now) * ((abs(weight_now) + 500) // 1000) AS line_now,
           sign(weight_filed) * ((abs(weight_filed) + 500) // 1000) AS line_filed
    FROM fact_weights
    WHERE year(date_date) = 2025
    GROUP BY country_code, material, article_id
)
SELECT country_code, material, sum(line_filed) / 100 AS filed_weight,
       sum(line_now) / 100 AS current_weight, sum(line_now - line_filed) / 100 AS correction,
       count(*) FILTER (units_filed IS DISTINCT FROM units_now) AS changed_lines
FROM versions
GROUP BY ALL
