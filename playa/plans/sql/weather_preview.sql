-- uses: weather_silver_upsert
SELECT * EXCLUDE (fetched_at) FROM weather_silver_upsert ORDER BY date DESC, county_name LIMIT 5
