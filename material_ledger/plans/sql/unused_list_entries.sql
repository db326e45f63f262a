WITH entries AS (
    SELECT 'scope_categories' AS list_name, mcc_3_name AS entry FROM scope_categories
    UNION SELECT 'scope_suppliers', preferred_supplier_name FROM scope_suppliers
    UNION SELECT 'material_vocabulary', material FROM material_vocabulary
    UNION SELECT 'material_aliases', alias FROM material_aliases
),
uses AS (
    SELECT 'scope_categories' AS list_name, mcc_3_name AS entry, article_id FROM articles
    UNION SELECT 'scope_suppliers', preferred_supplier_name, article_id FROM articles
    UNION SELECT 'material_vocabulary', material, article_id FROM parts
    UNION SELECT 'material_aliases', term, article_id FROM parts
)
SELECT list_name, entry, count(article_id) AS inactive_articles
FROM entries LEFT JOIN uses USING (list_name, entry)
GROUP BY list_name, entry
HAVING count(*) FILTER (article_id IN (SELECT article_id FROM facts)) = 0
