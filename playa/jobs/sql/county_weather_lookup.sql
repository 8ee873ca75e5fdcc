-- uses: counties_current, fetched_county_days
SELECT county_name, lat, lon, obs_time, fetched_at,
       temperature_average AS tavg, precipitation AS prcp, wind_speed AS wspd, pressure AS pres
FROM counties_current JOIN fetched_county_days USING (county_name)
WHERE obs_time BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2026-04-14'
