-- uses: drought_silver_upsert, counties_current
WITH weeks AS (
    SELECT state, map_date, dsci // 100 AS band,
           (SELECT max(aland) FROM counties_current WHERE geoid = fips)::DOUBLE AS area
    FROM drought_silver_upsert
    WHERE isodow(map_date) = 2 AND dsci BETWEEN 0 AND 500
)
SELECT state, map_date, sum(area) / 1e6 AS land_km2,
       sum(if(band = 0, area, 0)) / sum(area) AS share_band_0,
       sum(if(band = 1, area, 0)) / sum(area) AS share_band_1,
       sum(if(band = 2, area, 0)) / sum(area) AS share_band_2,
       sum(if(band = 3, area, 0)) / sum(area) AS share_band_3,
       sum(if(band = 4, area, 0)) / sum(area) AS share_band_4,
       sum(if(band = 5, area, 0)) / sum(area) AS share_band_5
FROM weeks
WHERE area > 0
GROUP BY state, map_date
