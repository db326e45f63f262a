SELECT blend, material_count, count(DISTINCT article_id) AS article_count,
       count(DISTINCT composition_label) AS label_count, sum(gross_grams) / 1000 AS gross_kg
FROM base
JOIN (
    SELECT article_id, string_agg(material, '+' ORDER BY material) AS blend,
           count(*)::INT AS material_count
    FROM mixes WHERE percentage > 0 GROUP BY article_id
) USING (article_id)
GROUP BY ALL
