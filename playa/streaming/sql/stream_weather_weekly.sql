-- uses: weather_silver_append
SELECT county_name, map_date, count(*) AS row_count,
       sum(precipitation) AS weekly_percipitation,
       avg(temperature_average) AS weekly_avg_temperature,
       avg(wind_speed) AS weekly_avg_winspeed,
       avg(pressure) AS weekly_avg_pressure
FROM weather_silver_append
WHERE county_name IS NOT NULL
GROUP BY ALL
