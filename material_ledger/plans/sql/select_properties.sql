SELECT article_id, property_code, property_desc, property_text FROM material_rows
