-- uses: weather_silver_upsert
SELECT * EXCLUDE (fetched_at)
FROM weather_silver_upsert
WHERE (precipitation < 0 OR temperature_min > temperature_max) IS NOT TRUE
