SELECT article_id, country_code, actualised_sales_qty, net_despatch_qty,
       article_desc, brand_name, brand_line_name, preferred_supplier_name,
       coalesce(private_brand_ind, 0) AS private_brand_ind, business_model_desc,
       mcc_1_name, mcc_2_name, mcc_3_name, bss_1_name, bss_2_name,
       coalesce(article_type_id, 0) AS article_type_id,
       composition_label, general_material,
       if(len(others) = 0, '', array_to_string(others, ' | ')) AS other_materials,
       if(grams IS NULL, NULL, coalesce(preferred_supplier_id, 0)) AS preferred_supplier_id,
       grams::BIGINT AS article_gross_weight_num,
       if(grams > 250000, 250000, grams)::BIGINT AS article_gross_weight_num_corrected
FROM quantities LEFT JOIN catalogue USING (article_id) LEFT JOIN materials USING (article_id)
