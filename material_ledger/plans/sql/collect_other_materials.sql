SELECT article_id, composition_label AS y02_materiaal, general_material AS qbc_materiaal,
       coalesce(array_to_string(others, ' | '), '') AS other_materials,
       len(others)::INT AS size_list_other
FROM materials
