WITH fact_counts AS (
    SELECT 'article_day' AS table_name, count(*) AS checked_rows,
           count(*) FILTER (article_id IS NULL) AS null_article,
           count(article_id) FILTER (article_id NOT IN (SELECT article_id FROM articles))
               AS unknown_article,
           count(*) FILTER (date_date IS NULL) AS null_date,
           count(*) FILTER (date_date > loaded_at::DATE) AS dated_after_load,
           count(*) FILTER (NOT regexp_full_match(coalesce(country_code, ''), '[A-Z]{2}'))
               AS bad_country,
           count(*) FILTER (net_despatch_qty IS NULL) AS null_quantity
    FROM article_day
),
article_counts AS (
    SELECT 'articles' AS table_name, count(*) AS checked_rows,
           count(*) FILTER (grams <= 0) AS no_weight,
           count(*) FILTER (grams > 250000) AS over_cap,
           count(*) FILTER (mcc_3_name IS NULL) AS null_category,
           count(*) FILTER (preferred_supplier_name IS NULL) AS null_supplier
    FROM catalogue
),
property_counts AS (
    SELECT 'article_properties' AS table_name, count(*) AS checked_rows,
           count(*) FILTER (article_id IS NULL) AS null_article,
           count(article_id) FILTER (article_id NOT IN (SELECT article_id FROM articles))
               AS unknown_article,
           count(*) FILTER (property_code IS NULL) AS null_code
    FROM article_properties
)
SELECT table_name, rule_name, checked_rows, failed_rows
FROM (
    UNPIVOT (
        FROM fact_counts
        UNION ALL BY NAME FROM article_counts
        UNION ALL BY NAME FROM property_counts
    )
    ON COLUMNS(* EXCLUDE (table_name, checked_rows)) INTO NAME rule_name VALUE failed_rows
)
