-- uses: nearest_stations, station_days_imperial, weather_silver_upsert
SELECT DISTINCT ON (county_name, date)
       days.* EXCLUDE (station_id),
       county_name,
       date_trunc('week', date - 1)::DATE + 1 AS map_date,
       year(date)::INTEGER AS year,
       station_id
FROM station_days_imperial days
JOIN nearest_stations USING (station_id)
ANTI JOIN weather_silver_upsert USING (county_name, date)
WHERE date BETWEEN DATE '2026-01-01' AND DATE '2026-04-30'
ORDER BY station_rank
