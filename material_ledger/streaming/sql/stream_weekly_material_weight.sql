SELECT date_trunc('week', date_date)::DATE AS week_start, country_code, material,
       sum(if(units > 0, percentage * grams * units, 0)) / 100000 AS sent_kg,
       sum(if(units < 0, percentage * grams * -units, 0)) / 100000 AS returned_kg
FROM country_facts JOIN catalogue USING (article_id) JOIN mixes USING (article_id)
WHERE date_date IS NOT NULL
GROUP BY ALL
