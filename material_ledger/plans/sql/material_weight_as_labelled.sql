SELECT country_code, material, count(DISTINCT facts.article_id) AS article_count,
       sum(coalesce(percentage, 100) * grams * units) / 100000 AS weight_kg
FROM facts
JOIN declarable USING (article_id)
LEFT JOIN label_versions v
    ON v.article_id = facts.article_id
    AND date_date::TIMESTAMP >= coalesce(valid_from, '-infinity')
    AND date_date::TIMESTAMP < coalesce(valid_to, 'infinity')
LEFT JOIN text_mixes ON text = composition_label
GROUP BY ALL
