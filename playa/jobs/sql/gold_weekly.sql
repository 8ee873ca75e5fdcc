-- uses: drought_silver_upsert, weather_silver_upsert
SELECT county, map_date, dsci,
       sum(precipitation) AS weekly_percipitation,
       avg(temperature_average) AS weekly_avg_temperature,
       avg(wind_speed) AS weekly_avg_winspeed,
       avg(pressure) AS weekly_avg_pressure
FROM drought_silver_upsert
JOIN (SELECT * RENAME (county_name AS county) FROM weather_silver_upsert) USING (county, map_date)
GROUP BY ALL
