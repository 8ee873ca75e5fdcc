-- uses: gold_weekly, clean_drought_deliveries, fetched_county_days
WITH early_index AS (
    SELECT DISTINCT ON (fips, map_date) *
    FROM clean_drought_deliveries
    WHERE object_key IS NULL AND landed_at < TIMESTAMP '2026-01-01'
    ORDER BY landed_at DESC, dsci DESC, county DESC, state DESC
), early_gold AS (
    SELECT DISTINCT county, i.map_date, dsci, true AS was_stored
    FROM early_index i JOIN fetched_county_days f ON f.county_name = i.county AND f.map_date = i.map_date
    WHERE fetched_at < TIMESTAMP '2026-01-01'
)
SELECT gold_weekly.*, coalesce(was_stored, false) AS was_stored
FROM gold_weekly LEFT JOIN early_gold USING (county, map_date, dsci)
