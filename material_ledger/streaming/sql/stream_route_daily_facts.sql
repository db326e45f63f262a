SELECT CASE WHEN article_id IS NULL OR date_date IS NULL OR net_despatch_qty IS NULL
                 OR NOT regexp_full_match(coalesce(country_code, ''), '[A-Z]{2}')
                 OR date_date > loaded_at::DATE THEN 'rejected'
            WHEN loaded_at::DATE - date_date > 7 THEN 'late'
            ELSE 'on_time' END AS route,
       date_trunc('month', loaded_at)::DATE AS load_month,
       count(*) AS row_count, coalesce(sum(net_despatch_qty), 0)::BIGINT AS net_despatch_qty
FROM article_day
GROUP BY ALL
