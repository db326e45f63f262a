WITH shares AS (
    FROM group_weights WHERE group_has_target AND group_weight > 0
)
SELECT 'material_share' AS output_name, count(*) AS row_count, sum(weight) / 100000 AS total_weight
FROM shares
UNION ALL SELECT 'matched_declaration', count(*), sum(hundredths) / 100 FROM matched_lines
UNION ALL SELECT 'unmatched_declaration', count(*), sum(hundredths) / 100
    FROM declared_lines WHERE NOT is_matched
UNION ALL SELECT 'article_materials', count(*), NULL FROM materials
UNION ALL SELECT 'attribute_coverage', count(DISTINCT len(others)), NULL
    FROM materials WHERE composition_label IS NULL AND general_material IS NULL
UNION ALL SELECT 'combine_article_facts', count(*), NULL FROM base
UNION ALL SELECT 'matched_audit', count(*), NULL FROM base WHERE is_matched
UNION ALL SELECT 'unmatched_audit', count(*), NULL FROM base WHERE NOT is_matched
UNION ALL SELECT 'control_counts', 1, NULL
UNION ALL SELECT 'declaration_totals', 2, NULL
