-- uses: clean_drought_deliveries
SELECT * EXCLUDE (object_key)
FROM clean_drought_deliveries
WHERE object_key IS NULL
QUALIFY row_number() OVER (PARTITION BY fips, map_date ORDER BY landed_at DESC, dsci DESC, county DESC, state DESC) = 1
