SELECT mcc_1_name, bss_2_name, material, weight / 100000 AS total_material_weight_kg
FROM group_weights
WHERE group_has_target
