SELECT county_name, year(obs_time)::INTEGER AS year, measure,
       count(*) FILTER (reading IS NULL) AS null_count,
       count(*) FILTER (isnan(reading)) AS nan_count,
       count(*) FILTER (NOT isnan(reading)) AS value_count,
       min(reading) FILTER (NOT isnan(reading)) AS min_value,
       max(reading) FILTER (NOT isnan(reading)) AS max_value
FROM county_weather
UNPIVOT INCLUDE NULLS (reading FOR measure IN (tavg, tmin, tmax, prcp, snow, wdir, wspd, wpgt, pres, tsun))
GROUP BY 1, 2, 3
