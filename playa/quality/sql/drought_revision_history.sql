-- uses: clean_drought_deliveries
WITH landings AS (
    SELECT fips, map_date, landed_at, max(dsci) AS dsci
    FROM clean_drought_deliveries
    WHERE object_key IS NULL
    GROUP BY 1, 2, 3
), changes AS (
    SELECT * FROM landings
    QUALIFY dsci IS DISTINCT FROM lag(dsci) OVER (PARTITION BY fips, map_date ORDER BY landed_at)
)
SELECT fips, map_date, (row_number() OVER timeline)::INTEGER AS version_no, dsci,
       dsci::BIGINT - lag(dsci) OVER timeline AS dsci_change,
       landed_at AS valid_from,
       lead(landed_at) OVER timeline AS valid_to
FROM changes
WINDOW timeline AS (PARTITION BY fips, map_date ORDER BY landed_at)
