WITH decimal_lines AS (
    SELECT article_id, country_code, material, sum(percentage * gross_grams) AS weight
    FROM base
    JOIN (
        SELECT article_id,
               first(property_text ORDER BY replace(lower(property_text), '.', ''), property_text)
                   AS property_text
        FROM article_properties
        WHERE property_code = 'Y02' AND property_text IS NOT NULL
        GROUP BY article_id
    ) USING (article_id)
    JOIN decimal_components USING (property_text)
    WHERE is_listed AND is_private_label
    GROUP BY ALL
)
SELECT country_code, material,
       count(*) FILTER (declared.weight IS DISTINCT FROM reread.weight) AS changed_lines,
       coalesce(sum(declared.weight), 0) / 100000 AS declared_kg,
       coalesce(sum(reread.weight), 0) / 100000 AS decimal_kg
FROM matched_lines declared
FULL JOIN decimal_lines reread USING (article_id, country_code, material)
GROUP BY ALL
