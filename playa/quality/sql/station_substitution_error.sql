-- uses: nearest_stations, station_days_imperial, judged_readings
SELECT measure, (floor(distance_km / 10) * 10)::INTEGER AS from_km, count(*) AS pair_count,
       avg(reading - value) AS bias,
       avg(abs(reading - value)) AS mean_absolute_error,
       sqrt(avg(pow(reading - value, 2))) AS root_mean_squared_error
FROM station_days_imperial
UNPIVOT (reading FOR measure IN (temperature_average, precipitation, wind_speed, pressure))
JOIN nearest_stations USING (station_id)
JOIN judged_readings USING (county_name, date, measure)
WHERE reading BETWEEN lowest AND highest AND value BETWEEN lowest AND highest
GROUP BY ALL
