SELECT article_id, country_code, actualised_sales_qty, net_despatch_qty,
       article_desc, brand_name, brand_line_name, preferred_supplier_name,
       coalesce(private_brand_ind, 0) AS private_brand_ind, business_model_desc,
       mcc_1_name, mcc_2_name, mcc_3_name, bss_1_name, bss_2_name,
       coalesce(article_type_id, 0) AS article_type_id
FROM quantities LEFT JOIN articles USING (article_id)
