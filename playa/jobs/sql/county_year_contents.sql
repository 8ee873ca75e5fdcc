-- What a compaction must leave unchanged.
-- uses: weather_silver_append
SELECT county_name, year, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date,
       sum(precipitation) AS precipitation_total
FROM weather_silver_append
GROUP BY county_name, year
