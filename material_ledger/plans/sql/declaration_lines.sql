SELECT report, article_id, country_code, material, preferred_supplier_id, article_type_id,
       private_brand_ind, net_despatch_qty, total_weight
FROM declared_lines
