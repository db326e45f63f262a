SELECT article_id, property_code, code_desc, property_text FROM cleaned
