SELECT mcc_1_name, bss_2_name, material,
       sign(weight) * ((20000 * abs(weight) + group_weight) // (2 * group_weight)) / 100
           AS material_share_percentage,
       weight / 100000 AS total_material_weight_kg, group_weight / 100000 AS total_bss2_weight_kg
FROM group_weights
WHERE group_has_target AND group_weight > 0
