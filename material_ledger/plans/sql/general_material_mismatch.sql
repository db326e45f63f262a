SELECT on_label.material AS label_material, general.material AS general_material,
       count(*) AS article_count, count(*) FILTER (held.material IS NULL) AS absent_count,
       min(article_id) AS example_article_id
FROM materials
JOIN text_main_materials on_label ON on_label.text = composition_label
JOIN text_main_materials general ON general.text = materials.general_material
LEFT JOIN text_mixes held ON held.text = composition_label AND held.material = general.material
WHERE article_id IS NOT NULL AND on_label.material <> general.material
GROUP BY on_label.material, general.material
