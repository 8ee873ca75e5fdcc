-- uses: weather_silver_upsert
WITH months AS (
    SELECT county_name, date_trunc('month', date)::DATE AS month_start, measure, avg(reading) AS mean_value
    FROM weather_silver_upsert UNPIVOT (reading FOR measure IN (temperature_average, precipitation))
    GROUP BY 1, 2, 3
    HAVING count(*) >= 20
)
SELECT m.*, avg(other.mean_value) AS normal_value, count(other.mean_value)::INTEGER AS normal_years,
       round(m.mean_value - avg(other.mean_value), 9) AS anomaly
FROM months m
LEFT JOIN months other
  ON other.county_name = m.county_name AND other.measure = m.measure
 AND month(other.month_start) = month(m.month_start) AND other.month_start <> m.month_start
GROUP BY 1, 2, 3, 4
