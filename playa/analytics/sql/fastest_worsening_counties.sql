-- uses: drought_silver_upsert
WITH weeks AS (SELECT * FROM drought_silver_upsert WHERE isodow(map_date) = 2 AND dsci BETWEEN 0 AND 500),
rises AS (
    SELECT later.*, later.dsci - earlier.dsci AS dsci_rise
    FROM weeks later JOIN weeks earlier ON earlier.fips = later.fips AND earlier.map_date = later.map_date - 28
)
SELECT map_date, (row_number() OVER (PARTITION BY map_date ORDER BY dsci_rise DESC, fips))::INTEGER AS rise_rank,
       fips, county, state, dsci, dsci_rise
FROM rises
WHERE dsci_rise > 0
QUALIFY rise_rank <= 10
