-- uses: drought_silver_upsert, weather_silver_upsert
WITH series AS (
    SELECT 'weather' AS source, county_name AS place, date AS day, 1 AS step FROM weather_silver_upsert
    UNION ALL
    SELECT 'drought', fips, map_date, 7 FROM drought_silver_upsert WHERE isodow(map_date) = 2
)
SELECT source, place, earlier + step AS gap_start, day - step AS gap_end,
       ((day - earlier) // step - 1)::INTEGER AS missing_count
FROM (SELECT *, lag(day) OVER (PARTITION BY source, place ORDER BY day) AS earlier FROM series)
WHERE day - earlier > step
