SELECT article_id,
       CASE WHEN grams IS NULL THEN 'unknown_article'
            WHEN coalesce(composition_label, '') = '' THEN 'no_label'
            WHEN component_count = 0 THEN 'unreadable_label'
            WHEN grams <= 0 THEN 'no_weight' END AS reason,
       min(date_date) AS first_date, max(date_date) AS last_date,
       min(loaded_at) AS first_loaded_at, sum(units)::BIGINT AS net_despatch_qty
FROM facts LEFT JOIN catalogue USING (article_id) LEFT JOIN readings USING (article_id)
WHERE article_id IS NOT NULL AND reason IS NOT NULL
GROUP BY ALL
