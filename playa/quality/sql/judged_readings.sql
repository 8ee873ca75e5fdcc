-- Every value of keyed silver weather beside the limits of its measure.
-- uses: weather_silver_upsert
SELECT county_name, date, measure, value, lowest, highest, days_maximum
FROM (SELECT *, temperature_max AS days_maximum FROM weather_silver_upsert)
UNPIVOT (value FOR measure IN (
    temperature_average, temperature_min, temperature_max, precipitation, snow,
    wind_direction, wind_speed, peak_wind_gust, pressure, daily_sun_minutes
))
JOIN (VALUES
    ('temperature_average', -130, 140), ('temperature_min', -130, 140), ('temperature_max', -130, 140),
    ('precipitation', 0, 75), ('snow', 0, 500), ('wind_direction', 0, 360), ('wind_speed', 0, 130),
    ('peak_wind_gust', 0, 260), ('pressure', 850, 1090), ('daily_sun_minutes', 0, 1440)
) limits(measure, lowest, highest) USING (measure)
