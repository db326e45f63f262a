SELECT article_id, country_code, material, percentage::DOUBLE AS stated_percentage,
       if(percentage_sum = 0, 100 / count(*) OVER (PARTITION BY article_id, country_code),
          100 * percentage / percentage_sum) AS rescaled_percentage,
       rescaled_percentage * gross_grams / 100000 AS weight_kg
FROM matched_lines
