WITH medians AS (
    SELECT mcc_3_name, mcc_2_name, mcc_1_name, median(article_gross_weight_num) AS grams
    FROM articles
    WHERE article_gross_weight_num BETWEEN 1 AND 250000
    GROUP BY GROUPING SETS ((mcc_3_name), (mcc_2_name), (mcc_1_name))
    HAVING count(*) >= 5
),
imputed AS (
    SELECT article_id,
           CASE WHEN m3.grams IS NOT NULL THEN 'mcc_3' WHEN m2.grams IS NOT NULL THEN 'mcc_2'
                WHEN m1.grams IS NOT NULL THEN 'mcc_1' ELSE 'all' END AS basis,
           coalesce(m3.grams, m2.grams, m1.grams, (
               SELECT median(article_gross_weight_num) FROM articles
               WHERE article_gross_weight_num BETWEEN 1 AND 250000)) AS imputed_grams,
           (SELECT coalesce(sum(units), 0) FROM facts WHERE facts.article_id = a.article_id)::BIGINT
               AS net_despatch_qty
    FROM catalogue a
    LEFT JOIN medians m3 ON m3.mcc_3_name = a.mcc_3_name
    LEFT JOIN medians m2 ON m2.mcc_2_name = a.mcc_2_name
    LEFT JOIN medians m1 ON m1.mcc_1_name = a.mcc_1_name
    WHERE a.grams <= 0
)
SELECT *, imputed_grams * net_despatch_qty / 1000 AS imputed_kg FROM imputed
