SELECT property_text,
       (row_number() OVER (PARTITION BY property_text ORDER BY place) - 1)::INT AS component_index,
       material, percentage
FROM decimal_components
