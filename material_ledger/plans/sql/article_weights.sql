SELECT article_id, coalesce(preferred_supplier_id, 0) AS preferred_supplier_id,
       grams::BIGINT AS article_gross_weight_num,
       if(grams > 250000, 250000, grams)::BIGINT AS article_gross_weight_num_corrected
FROM catalogue
