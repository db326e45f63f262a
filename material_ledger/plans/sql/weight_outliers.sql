SELECT article_id, mcc_3_name, article_gross_weight_num,
       median(article_gross_weight_num) OVER category AS median_grams,
       article_gross_weight_num / median_grams AS ratio, if(ratio > 1, 'high', 'low') AS direction
FROM articles
WHERE mcc_3_name IS NOT NULL AND article_gross_weight_num > 0
WINDOW category AS (PARTITION BY mcc_3_name)
QUALIFY count(*) OVER category >= 5
    AND (article_gross_weight_num >= 10 * median_grams
         OR 10 * article_gross_weight_num <= median_grams)
