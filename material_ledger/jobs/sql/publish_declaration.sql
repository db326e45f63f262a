SELECT 2025 AS report_year, article_id, country_code, material, net_despatch_qty, total_weight
FROM matched_lines
