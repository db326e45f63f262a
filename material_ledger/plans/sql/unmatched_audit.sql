SELECT article_id, composition_label, mcc_1_name, mcc_2_name, preferred_supplier_name,
       net_despatch_qty, business_model_desc, grams::BIGINT AS article_gross_weight_num
FROM base
WHERE NOT is_matched
