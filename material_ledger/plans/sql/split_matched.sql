SELECT article_id, country_code, net_despatch_qty, is_matched FROM base
