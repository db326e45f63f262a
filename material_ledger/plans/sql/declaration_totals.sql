SELECT report, count(article_id) AS line_count, sum(hundredths) / 100 AS total_weight,
       sum(net_despatch_qty)::BIGINT AS total_net_despatch
FROM (VALUES ('matched'), ('unmatched')) AS reports(report) LEFT JOIN declared_lines USING (report)
GROUP BY report
