SELECT term, is_alias, count(DISTINCT article_id) AS article_count,
       count(DISTINCT article_id) FILTER (NOT is_matched) AS unmatched_article_count,
       sum(percentage * gross_grams) / 100000 AS weight_kg,
       row_number() OVER (ORDER BY sum(percentage * gross_grams) DESC, term) AS place
FROM base JOIN parts USING (article_id)
WHERE NOT is_known AND term <> ''
GROUP BY term, is_alias
