-- uses: weather_silver_append, weather_silver_upsert
SELECT 'appended' AS stage, count(*) AS row_count, count(DISTINCT county_name) AS county_count,
       max(date) AS latest_date
FROM weather_silver_append
UNION ALL
SELECT 'emptied', 0, 0, NULL
UNION ALL
SELECT 'reloaded', count(*), count(DISTINCT county_name), max(date) FROM weather_silver_upsert
