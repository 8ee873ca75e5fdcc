-- uses: weather_silver_upsert
WITH days AS (
    SELECT *, round(quantile_cont(temperature_max, 0.95) OVER (PARTITION BY county_name), 9) AS threshold
    FROM weather_silver_upsert
    WHERE temperature_max BETWEEN -130 AND 140
), hot AS (
    SELECT *, date - 1 IS DISTINCT FROM lag(date) OVER (PARTITION BY county_name ORDER BY date) AS begins
    FROM days
    WHERE temperature_max > threshold
), dated AS (
    SELECT *, max(date) FILTER (begins) OVER (PARTITION BY county_name ORDER BY date) AS start_date FROM hot
)
SELECT county_name, start_date, max(date) AS end_date, count(*)::INTEGER AS day_count,
       max(temperature_max) AS hottest, threshold
FROM dated
GROUP BY county_name, start_date, threshold
HAVING count(*) >= 3
