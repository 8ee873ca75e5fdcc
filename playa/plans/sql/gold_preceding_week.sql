-- uses: drought_silver_upsert, weather_silver_upsert
SELECT county, i.map_date, dsci,
       sum(precipitation) AS weekly_percipitation,
       avg(temperature_average) AS weekly_avg_temperature,
       avg(wind_speed) AS weekly_avg_winspeed,
       avg(pressure) AS weekly_avg_pressure
FROM drought_silver_upsert i
JOIN weather_silver_upsert days ON county_name = county AND days.map_date = i.map_date - 7
GROUP BY ALL
