SELECT article_id, country_code, material,
       CASE WHEN filed.hundredths IS NULL THEN 'added'
            WHEN edited.hundredths IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       filed.hundredths / 100 AS old_weight, edited.hundredths / 100 AS new_weight,
       (coalesce(edited.hundredths, 0) - coalesce(filed.hundredths, 0)) / 100 AS correction
FROM matched_lines filed
FULL JOIN relabelled_lines edited USING (article_id, country_code, material)
WHERE filed.hundredths IS DISTINCT FROM edited.hundredths
