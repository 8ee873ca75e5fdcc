-- uses: clean_drought_deliveries
SELECT DISTINCT ON (as_of, fips, map_date) as_of, fips, map_date, county, state, dsci
FROM clean_drought_deliveries
JOIN (VALUES (DATE '2025-01-01'), (DATE '2026-01-01'), (DATE '2026-04-17')) days(as_of) ON landed_at <= as_of
WHERE object_key IS NULL
ORDER BY landed_at DESC, dsci DESC, county DESC, state DESC
