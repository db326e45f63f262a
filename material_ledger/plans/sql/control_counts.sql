SELECT count(*) AS base_rows,
       count(*) FILTER (is_matched) AS matched_rows,
       count(*) FILTER (NOT is_matched) AS unmatched_rows,
       count(*) FILTER (alias_used) AS edge_case_flag_count,
       count(*) FILTER (is_matched AND is_private_label) AS private_label_rows
FROM base
