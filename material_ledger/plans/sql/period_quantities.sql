SELECT article_id, country_code,
       sum(actualised_sales_qty)::BIGINT AS actualised_sales_qty,
       sum(net_despatch_qty)::BIGINT AS net_despatch_qty
FROM facts
GROUP BY ALL
