SELECT article_id, part_index, term, material, percentage::DOUBLE AS percentage
FROM parts
WHERE is_known
