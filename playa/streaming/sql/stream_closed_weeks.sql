-- uses: fetched_county_days
SELECT county_name, map_date, count(*)::INTEGER AS day_count,
       sum(precipitation) AS weekly_percipitation,
       avg(temperature_average) AS weekly_avg_temperature,
       avg(wind_speed) AS weekly_avg_winspeed,
       avg(pressure) AS weekly_avg_pressure
FROM (
    SELECT DISTINCT ON (county_name, date) *
    FROM fetched_county_days
    WHERE county_name IS NOT NULL AND fetched_at < map_date + 21
    ORDER BY fetched_at DESC, obs_time DESC
)
WHERE map_date + 21 <= (SELECT max(fetched_at) FROM county_weather)
GROUP BY ALL
