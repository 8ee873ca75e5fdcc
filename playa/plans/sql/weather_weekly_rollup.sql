-- uses: weather_silver_upsert
SELECT * EXCLUDE (east, north),
       CASE WHEN sqrt(east * east + north * north) >= 1e-6
            THEN round((degrees(atan2(east, north)) + 360) % 360, 3) % 360 END AS wind_direction
FROM (
    SELECT county_name, map_date, count(*)::INTEGER AS day_count,
           min(temperature_min) AS temperature_min,
           max(temperature_max) AS temperature_max,
           max(peak_wind_gust) AS peak_wind_gust,
           sum(precipitation) AS precipitation,
           sum(snow) AS snow,
           sum(daily_sun_minutes) AS sun_minutes,
           avg(sin(radians(wind_direction))) FILTER (wind_direction BETWEEN 0 AND 360) AS east,
           avg(cos(radians(wind_direction))) FILTER (wind_direction BETWEEN 0 AND 360) AS north
    FROM weather_silver_upsert
    GROUP BY county_name, map_date
)
