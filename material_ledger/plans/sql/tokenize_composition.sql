SELECT article_id, part_index, stated::DOUBLE AS percentage, words FROM parts
