SELECT term, is_alias, material, is_known, part_count, article_count FROM terms
