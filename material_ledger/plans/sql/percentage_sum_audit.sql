SELECT article_id, text AS composition_label,
       (sum(percentage) FILTER (is_known))::DOUBLE AS percentage_sum,
       (count(*) FILTER (is_known AND stated IS NULL))::INT AS defaulted_components,
       (count(*) FILTER (NOT is_known AND term <> ''))::INT AS unknown_parts,
       (count(*) FILTER (is_known AND percentage > 100))::INT AS oversized_components,
       (count(*) FILTER (is_known) - count(DISTINCT material) FILTER (is_known))::INT
           AS repeated_components
FROM parts
GROUP BY article_id, text
HAVING percentage_sum <> 100
