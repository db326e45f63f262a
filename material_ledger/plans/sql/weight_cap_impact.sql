SELECT report, country_code, material, count(*) AS line_count,
       count(*) FILTER (grams > 250000) AS capped_lines, sum(hundredths) / 100 AS raw_weight_kg,
       sum(sign(capped) * ((abs(capped) + 500) // 1000)) / 100 AS capped_weight_kg
FROM (
    SELECT *, coalesce(percentage, 100) * least(grams, 250000) * net_despatch_qty AS capped
    FROM declared_lines
)
GROUP BY ALL
