SELECT article_id, change_id, changed_at, composition_label,
       coalesce(components, '') AS components, edit_count
FROM last_label_edits LEFT JOIN text_readings ON text = composition_label
WHERE change_type <> 'delete'
