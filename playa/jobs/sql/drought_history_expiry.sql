-- uses: clean_drought_deliveries
WITH versions AS (
    SELECT DISTINCT ON (fips, map_date, landed_at) fips, map_date, landed_at, county, state, dsci
    FROM clean_drought_deliveries
    WHERE object_key IS NULL
    ORDER BY dsci DESC, county DESC, state DESC
)
FROM versions
QUALIFY coalesce(lead(landed_at) OVER (PARTITION BY fips, map_date ORDER BY landed_at) > TIMESTAMP '2026-01-01', true)
