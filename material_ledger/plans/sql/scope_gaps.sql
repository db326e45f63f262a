SELECT if(supplier_listed, 'scope_categories', 'scope_suppliers') AS list_name,
       if(supplier_listed, mcc_3_name, preferred_supplier_name) AS missing_entry,
       count(DISTINCT article_id) AS article_count,
       sum(net_despatch_qty)::BIGINT AS net_despatch_qty, sum(gross_grams) / 1000 AS gross_kg
FROM base
WHERE category_listed <> supplier_listed
GROUP BY ALL
