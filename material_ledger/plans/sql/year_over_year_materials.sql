SELECT mcc_1_name, material, earlier / 100000 AS kg_2024, later / 100000 AS kg_2025,
       if(earlier > 0, 100 * (later - earlier) / earlier, NULL) AS change_percentage,
       fresh / 100000 AS new_article_kg
FROM (
    SELECT mcc_1_name, material,
           sum(if(year(date_date) = 2024, weight, 0)) AS earlier,
           sum(if(year(date_date) = 2025, weight, 0)) AS later,
           sum(if(article_id IN (SELECT article_id FROM fact_weights WHERE year(date_date) = 2024),
                  0, weight)) AS fresh
    FROM fact_weights
    WHERE year(date_date) IN (2024, 2025)
    GROUP BY mcc_1_name, material
)
