SELECT mcc_1_name, bss_2_name, material, weight / 100000 AS total_material_weight_kg,
       group_has_target
FROM group_weights
