-- uses: weather_silver_upsert
SELECT county_name, date,
       sum(precipitation) OVER last_30 AS precipitation_30d,
       (count(precipitation) OVER last_30)::INTEGER AS days_30d,
       sum(precipitation) OVER last_90 AS precipitation_90d,
       (count(precipitation) OVER last_90)::INTEGER AS days_90d,
       sum(precipitation) OVER since_october AS water_year_precipitation
FROM weather_silver_upsert
WINDOW last_30 AS (PARTITION BY county_name ORDER BY date RANGE INTERVAL 29 DAY PRECEDING),
       last_90 AS (PARTITION BY county_name ORDER BY date RANGE INTERVAL 89 DAY PRECEDING),
       since_october AS (PARTITION BY county_name, if(month(date) >= 10, year, year - 1) ORDER BY date)
