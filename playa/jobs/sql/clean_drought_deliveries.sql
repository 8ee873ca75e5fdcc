-- uses: drought_deliveries
SELECT county, state, fips, dsci_value AS dsci, map_date, year(map_date)::INTEGER AS year, landed_at, object_key
FROM drought_deliveries
WHERE bad_field IS NULL
