SELECT country_code, material, count(*) AS article_count, sum(hundredths) / 100 AS total_weight
FROM relabelled_lines
GROUP BY ALL
