-- uses: drought_deliveries
SELECT mapdate, state, county, fips, dsci, statisticstype, landed_at, bad_field,
       CASE WHEN bad_field = 'mapdate' AND mapdate IS NOT NULL OR bad_field = 'dsci' AND dsci IS NOT NULL
            THEN 'unreadable' ELSE 'missing' END AS problem
FROM drought_deliveries
WHERE object_key IS NULL AND bad_field IS NOT NULL
