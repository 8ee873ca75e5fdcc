-- uses: drought_silver_upsert, weather_silver_upsert, counties_current
WITH lost AS (
    SELECT *, (SELECT min(county_name) FROM counties_current
               WHERE repeat('0', 5 - length(geoid)) || geoid = repeat('0', 5 - length(fips)) || fips) AS matched_name
    FROM drought_silver_upsert i
    WHERE NOT EXISTS (FROM weather_silver_upsert w WHERE w.county_name = i.county AND w.map_date = i.map_date)
)
SELECT fips, lost.map_date, county, matched_name, dsci,
       sum(precipitation) AS weekly_percipitation,
       avg(temperature_average) AS weekly_avg_temperature,
       avg(wind_speed) AS weekly_avg_winspeed,
       avg(pressure) AS weekly_avg_pressure
FROM lost
JOIN weather_silver_upsert days ON county_name = matched_name AND days.map_date = lost.map_date
GROUP BY ALL
