SELECT * EXCLUDE (hundredths), hundredths / 100 AS total_weight,
       if(sum(hundredths) OVER node > 0, hundredths / sum(hundredths) OVER node, NULL)
           AS share_of_node
FROM (
    SELECT depth::INT AS depth,
           if(depth >= 1, mcc_1_name, NULL) AS mcc_1_name,
           if(depth >= 2, mcc_2_name, NULL) AS mcc_2_name,
           if(depth >= 3, mcc_3_name, NULL) AS mcc_3_name,
           material, count(DISTINCT article_id) AS article_count, sum(hundredths) AS hundredths
    FROM matched_lines, range(4) AS depths(depth)
    GROUP BY ALL
)
WINDOW node AS (PARTITION BY depth, mcc_1_name, mcc_2_name, mcc_3_name)
