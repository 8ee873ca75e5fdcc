-- uses: clean_drought_deliveries
SELECT * EXCLUDE (landed_at) FROM clean_drought_deliveries WHERE object_key IS NOT NULL
