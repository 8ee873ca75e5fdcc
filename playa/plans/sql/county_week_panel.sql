-- uses: drought_silver_upsert, weather_silver_upsert
SELECT fips, i.map_date, state, county, dsci, count(date)::INTEGER AS day_count,
       sum(precipitation) AS precipitation,
       avg(temperature_average) AS temperature,
       avg(wind_speed) AS wind_speed,
       avg(pressure) AS pressure
FROM drought_silver_upsert i
LEFT JOIN weather_silver_upsert days ON county_name = county AND days.map_date = i.map_date
WHERE isodow(i.map_date) = 2 AND dsci BETWEEN 0 AND 500
GROUP BY ALL
