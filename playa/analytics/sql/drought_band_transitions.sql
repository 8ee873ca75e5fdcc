-- uses: drought_silver_upsert
WITH weeks AS (
    SELECT * FROM drought_silver_upsert WHERE isodow(map_date) = 2 AND dsci BETWEEN 0 AND 500
), counted AS (
    SELECT earlier.state, earlier.dsci // 100 AS from_band, later.dsci // 100 AS to_band, count(*) AS county_weeks
    FROM weeks earlier
    JOIN weeks later ON later.fips = earlier.fips AND later.map_date = earlier.map_date + 28
    GROUP BY ALL
)
SELECT *, county_weeks / sum(county_weeks) OVER (PARTITION BY state, from_band) AS share
FROM counted
