-- uses: clean_drought_deliveries
SELECT county, state, fips, dsci, map_date, year FROM clean_drought_deliveries WHERE object_key IS NULL
