SELECT report, material, mcc_3_name, preferred_supplier_name, article_desc, article_id,
       business_model_desc, country_code, net_despatch_qty, total_weight
FROM declared_lines
