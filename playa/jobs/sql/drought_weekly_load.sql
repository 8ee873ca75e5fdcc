-- uses: clean_drought_deliveries, newest_bronze_objects
SELECT county, state, fips, dsci, map_date, year
FROM clean_drought_deliveries
WHERE object_key IN (SELECT object_key FROM newest_bronze_objects WHERE source = 'drought')
