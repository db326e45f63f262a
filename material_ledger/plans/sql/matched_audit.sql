SELECT article_id, mcc_1_name, composition_label, components,
       if(alias_used, 'Yes', 'No') AS edge_case_flag, bss_2_name
FROM base
WHERE is_matched
