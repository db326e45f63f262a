SELECT article_id, composition_label, general_material,
       coalesce(array_to_string(others, ' | '), '') AS other_materials,
       len(others)::INT AS size_list_other
FROM materials
