-- uses: nearest_stations, station_days_imperial
SELECT county_name, date, count(*)::INTEGER AS station_count,
       weighted_avg(temperature_average, weight) AS temperature_average,
       weighted_avg(precipitation, weight) AS precipitation,
       weighted_avg(wind_speed, weight) AS wind_speed,
       weighted_avg(pressure, weight) AS pressure
FROM (SELECT *, pow(greatest(distance_km, 1), -2) AS weight FROM nearest_stations)
JOIN station_days_imperial USING (station_id)
GROUP BY county_name, date
