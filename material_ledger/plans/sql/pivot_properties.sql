SELECT article_id,
       min(text) FILTER (code_desc = 'Y02 - materiaal') AS y02_materiaal,
       min(text) FILTER (code_desc = 'QBC - materiaal') AS qbc_materiaal,
       min(text) FILTER (code_desc = 'V01 - materiaal voering') AS v01_materiaal_voering,
       min(text) FILTER (code_desc = 'Z01 - material sole') AS z01_material_sole
FROM cells
GROUP BY article_id
