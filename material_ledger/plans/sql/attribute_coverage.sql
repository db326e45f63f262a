SELECT len(others)::INT AS size_list_other, count(*) AS article_count
FROM materials
WHERE composition_label IS NULL AND general_material IS NULL
GROUP BY ALL
