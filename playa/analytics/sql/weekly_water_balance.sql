-- uses: weather_silver_upsert, counties_current
WITH days AS (
    SELECT county_name, map_date, precipitation,
           (temperature_min - 32) / 1.8 AS low, (temperature_max - 32) / 1.8 AS high,
           radians(lat) AS phi, 2 * pi() * dayofyear(date) / 365 AS season,
           0.409 * sin(season - 1.39) AS delta,
           acos(least(1, greatest(-1, -tan(phi) * tan(delta)))) AS omega,
           1440 / pi() * 0.082 * (1 + 0.033 * cos(season))
               * (omega * sin(phi) * sin(delta) + cos(phi) * cos(delta) * sin(omega)) AS radiation
    FROM weather_silver_upsert JOIN counties_current USING (county_name)
    WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND precipitation BETWEEN 0 AND 75
      AND -130 <= temperature_min AND temperature_min <= temperature_max AND temperature_max <= 140
), weeks AS (
    SELECT county_name, map_date, count(*)::INTEGER AS day_count, sum(precipitation) AS precipitation,
           sum(0.0023 * greatest(0, (low + high) / 2 + 17.8) * sqrt(high - low) * 0.408 * radiation) / 25.4
               AS evapotranspiration
    FROM days
    GROUP BY ALL
)
SELECT *, precipitation - evapotranspiration AS balance,
       sum(precipitation - evapotranspiration)
           OVER (PARTITION BY county_name, year(map_date) + (month(map_date) >= 10)::INTEGER ORDER BY map_date)
           AS water_year_balance
FROM weeks
