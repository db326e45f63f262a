SELECT article_id, country_code, material, total_weight, line_end / 100 AS cumulative_weight,
       min(point)::INT AS first_point, count(*)::INT AS hits
FROM (
    SELECT *, sum(hundredths) OVER (ORDER BY article_id, country_code, material) AS line_end,
           sum(hundredths) OVER () AS whole
    FROM matched_lines WHERE hundredths > 0
)
JOIN range(1, 201) AS points(point)
    ON (2 * point - 1) * whole > 400 * (line_end - hundredths)
    AND (2 * point - 1) * whole <= 400 * line_end
GROUP BY ALL
