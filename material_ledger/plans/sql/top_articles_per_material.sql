SELECT country_code, material, (row_number() OVER heaviest_first)::INT AS place, article_id,
       preferred_supplier_name, total_weight,
       sum(hundredths) OVER heaviest_first
           / sum(hundredths) OVER (PARTITION BY country_code, material) AS cumulative_share
FROM matched_lines
WHERE hundredths > 0
WINDOW heaviest_first AS (PARTITION BY country_code, material ORDER BY hundredths DESC, article_id)
QUALIFY place <= 10
