WITH RECURSIVE accounts AS (
    SELECT preferred_supplier_id AS id, name, name_key, supplier_listed, count(*) AS article_count
    FROM catalogue JOIN name_keys ON name = preferred_supplier_name
    WHERE preferred_supplier_id IS NOT NULL
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT DISTINCT a.id AS member, b.id AS neighbour
    FROM accounts a JOIN accounts b USING (name_key)
    WHERE name_key <> ''
),
reached AS (
    SELECT id AS origin, id AS member FROM accounts
    UNION
    SELECT origin, neighbour FROM reached JOIN links USING (member)
)
SELECT own.id AS preferred_supplier_id, own.name AS preferred_supplier_name,
       min(other.id) AS group_id, own.article_count, own.supplier_listed AS name_listed,
       bool_or(other.supplier_listed) AS group_listed
FROM reached JOIN accounts own ON own.id = origin JOIN accounts other ON other.id = member
GROUP BY ALL
