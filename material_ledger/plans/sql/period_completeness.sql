WITH days AS (
    SELECT date_date, country_code, count(loaded_at) AS row_count,
           row_count - count(DISTINCT [article_id, actualised_sales_qty, net_despatch_qty])
               FILTER (loaded_at IS NOT NULL) AS repeated_rows,
           coalesce(sum(units), 0)::BIGINT AS net_despatch_qty
    FROM (SELECT DATE '2025-01-01' + range::INT AS date_date, unnest(['NL', 'BE']) AS country_code
          FROM range(365))
    LEFT JOIN facts USING (date_date, country_code)
    GROUP BY date_date, country_code
)
SELECT day.*, median(other.row_count) AS usual_rows,
       day.row_count / nullif(usual_rows, 0) AS volume_ratio
FROM days day JOIN days other
  ON other.country_code = day.country_code AND abs(other.date_date - day.date_date) IN (7, 14, 21, 28)
GROUP BY 1, 2, 3, 4, 5
