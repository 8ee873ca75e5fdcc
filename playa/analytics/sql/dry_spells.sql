-- uses: weather_silver_upsert
WITH dry AS (
    SELECT *, date - 1 IS DISTINCT FROM lag(date) OVER (PARTITION BY county_name ORDER BY date) AS begins
    FROM weather_silver_upsert
    WHERE precipitation < 0.04
), dated AS (
    SELECT *, max(date) FILTER (begins) OVER (PARTITION BY county_name ORDER BY date) AS start_date FROM dry
)
SELECT county_name, start_date, max(date) AS end_date, count(*)::INTEGER AS day_count,
       max(temperature_max) AS hottest
FROM dated
GROUP BY county_name, start_date
HAVING count(*) >= 14
