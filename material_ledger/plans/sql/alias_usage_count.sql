SELECT count(*) AS edge_case_flag_count FROM base WHERE alias_used
