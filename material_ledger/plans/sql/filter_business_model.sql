SELECT article_id, country_code, net_despatch_qty, components
FROM base
WHERE is_matched AND is_private_label
