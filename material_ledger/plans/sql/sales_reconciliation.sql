SELECT article_id, country_code, report, sold_units, sales_only_units, netted_units,
       despatch_only_units, net_despatch_qty AS declared_units, sum(hundredths) / 100 AS total_weight,
       sum(sales_only_units * coalesce(grams, 0) * coalesce(percentage, 100)) / 100000 AS sales_only_kg
FROM declared_lines JOIN (
    SELECT article_id, country_code,
           coalesce(sum(sold), 0)::BIGINT AS sold_units,
           coalesce(sum(sold) FILTER (sent IS NULL), 0)::BIGINT AS sales_only_units,
           coalesce(sum(sold - sent), 0)::BIGINT AS netted_units,
           coalesce(sum(sent) FILTER (sold IS NULL), 0)::BIGINT AS despatch_only_units
    FROM (SELECT *, actualised_sales_qty AS sold, net_despatch_qty AS sent FROM facts)
    GROUP BY ALL
) USING (article_id, country_code)
GROUP BY ALL
