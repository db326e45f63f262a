WITH RECURSIVE trimmed AS (
    SELECT mcc_3_name, 0 AS rounds, count(*) AS articles, list(article_gross_weight_num) AS kept
    FROM articles
    WHERE mcc_3_name IS NOT NULL AND article_gross_weight_num > 0
    GROUP BY mcc_3_name
    UNION ALL
    SELECT mcc_3_name, rounds + 1, articles, narrowed
    FROM (
        SELECT *, list_filter(kept, lambda grams: abs(ln(grams) - centre) <= reach) AS narrowed
        FROM (
            SELECT *, list_avg(logs) AS centre, 3 * list_stddev_pop(logs) + 1e-9 AS reach
            FROM (SELECT *, list_transform(kept, lambda grams: ln(grams)) AS logs FROM trimmed)
        )
    )
    WHERE len(narrowed) < len(kept)
)
SELECT mcc_3_name, rounds, len(kept) AS kept_count, articles - len(kept) AS removed_count,
       list_min(kept) AS low_grams, list_max(kept) AS high_grams,
       exp(list_avg(list_transform(kept, lambda grams: ln(grams)))) AS typical_grams
FROM trimmed
QUALIFY rounds = max(rounds) OVER (PARTITION BY mcc_3_name)
