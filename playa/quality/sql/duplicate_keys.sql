-- uses: drought_history_load, weather_silver_append
SELECT 'drought' AS source, fips AS place, map_date AS key_date, count(*) AS row_count,
       count(DISTINCT (county, state, dsci)) AS version_count
FROM drought_history_load
GROUP BY ALL
HAVING count(*) > 1
UNION ALL
SELECT 'weather', county_name, date, count(*), count(DISTINCT whole_row)
FROM weather_silver_append whole_row
WHERE county_name IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
