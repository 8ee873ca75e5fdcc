-- uses: drought_silver_upsert, weather_silver_upsert, counties_current
SELECT county_name, coalesce(weeks, 0) AS drought_rows, coalesce(days, 0) AS weather_rows,
       coalesce(listed, false) AS in_counties
FROM (SELECT county AS county_name, count(*) AS weeks FROM drought_silver_upsert GROUP BY 1)
FULL JOIN (SELECT county_name, count(*) AS days FROM weather_silver_upsert GROUP BY 1) USING (county_name)
FULL JOIN (SELECT county_name, true AS listed FROM counties_current) USING (county_name)
WHERE weeks IS NULL OR days IS NULL OR listed IS NULL
