WITH evidence AS (
    FROM matched_lines WHERE hundredths > 0
),
gaps AS (
    SELECT mcc_3_name, country_code, sum(hundredths) / 100 AS unmatched_kg,
           if(mcc_3_name IN (SELECT mcc_3_name FROM evidence), 'category', 'overall') AS basis
    FROM declared_lines WHERE NOT is_matched GROUP BY mcc_3_name, country_code
),
weighed AS (
    SELECT gaps.*, material, sum(hundredths) AS hundredths
    FROM gaps JOIN evidence ON basis = 'overall' OR gaps.mcc_3_name = evidence.mcc_3_name
    GROUP BY ALL
)
SELECT mcc_3_name, country_code, material, basis,
       hundredths / sum(hundredths) OVER (PARTITION BY mcc_3_name, country_code) AS mix_share,
       mix_share * unmatched_kg AS estimated_kg
FROM weighed
