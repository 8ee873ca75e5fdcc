-- uses: drought_silver_upsert, weather_silver_upsert
SELECT county_name, date, precipitation, temperature_average, index_date, dsci,
       (date - index_date)::INTEGER AS index_age_days
FROM weather_silver_upsert
ASOF LEFT JOIN (
    SELECT county, map_date AS index_date, arg_min(dsci, fips) AS dsci FROM drought_silver_upsert GROUP BY 1, 2
) ON county_name = county AND date >= index_date
