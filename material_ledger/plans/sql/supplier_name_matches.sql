SELECT preferred_supplier_name, listed.name AS listed_name,
       levenshtein(own.name_key, listed.name_key)::INT AS distance, article_count
FROM (
    SELECT preferred_supplier_name, count(*) AS article_count
    FROM catalogue WHERE NOT supplier_listed GROUP BY ALL
)
JOIN name_keys own ON own.name = preferred_supplier_name
CROSS JOIN (FROM name_keys WHERE name IN (FROM scope_suppliers)) listed
WHERE own.name_key <> '' AND listed.name_key <> '' AND distance <= 2
QUALIFY row_number() OVER (PARTITION BY preferred_supplier_name ORDER BY distance, listed_name) = 1
