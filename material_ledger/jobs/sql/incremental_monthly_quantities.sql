SELECT article_id, country_code, date_trunc('month', date_date)::DATE AS month_start,
       count(*) AS row_count,
       coalesce(sum(actualised_sales_qty), 0)::BIGINT AS actualised_sales_qty,
       coalesce(sum(net_despatch_qty), 0)::BIGINT AS net_despatch_qty
FROM article_day
WHERE date_date IS NOT NULL
GROUP BY ALL
