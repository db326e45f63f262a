SELECT country_code, if(is_matched, 'material', 'unmatched') AS line_type, material,
       count(*) AS article_count, sum(net_despatch_qty)::BIGINT AS net_units,
       sum(hundredths) / 100 AS total_weight
FROM declared_lines
GROUP BY ALL
UNION ALL
SELECT country_code, 'total', NULL, count(*), sum(net_despatch_qty)::BIGINT, sum(hundredths) / 100
FROM (
    SELECT country_code, article_id, net_despatch_qty, sum(hundredths) AS hundredths
    FROM declared_lines GROUP BY ALL
)
GROUP BY country_code
