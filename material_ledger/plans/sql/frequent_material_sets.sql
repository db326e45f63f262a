WITH RECURSIVE supports AS (
    SELECT material, count(*) / (SELECT count(DISTINCT article_id) FROM mixes) AS own_support
    FROM mixes GROUP BY material
),
members AS (
    FROM mixes JOIN supports USING (material)
),
subsets AS (
    SELECT article_id, material AS materials, material AS newest, 1 AS set_size,
           own_support AS by_chance
    FROM members
    UNION ALL
    SELECT article_id, materials || '+' || material, material, set_size + 1, by_chance * own_support
    FROM subsets JOIN members USING (article_id)
    WHERE material > newest
)
SELECT materials, set_size, count(*) AS article_count, count(*) / articles AS support,
       support / min(by_chance) AS lift
FROM subsets, (SELECT count(DISTINCT article_id) AS articles FROM mixes)
WHERE set_size > 1
GROUP BY materials, set_size, articles
HAVING count(*) * 200 >= articles
