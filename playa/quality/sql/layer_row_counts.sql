-- uses: drought_history_load, drought_silver_upsert, weather_silver_upsert, accepted_county_rows, counties_current
SELECT source, raw AS raw_rows, raw - accepted AS rejected_rows, accepted - kept AS superseded_rows,
       kept AS silver_rows
FROM (
    SELECT 'drought' AS source,
           (SELECT count(*) FROM drought_records) AS raw,
           (SELECT count(*) FROM drought_history_load) AS accepted,
           (SELECT count(*) FROM drought_silver_upsert) AS kept
    UNION ALL
    SELECT 'weather', count(*), count(county_name), (SELECT count(*) FROM weather_silver_upsert)
    FROM county_weather
    UNION ALL
    SELECT 'counties',
           (SELECT count(*) FROM county_attributes),
           (SELECT count(county_name) FROM accepted_county_rows),
           (SELECT count(*) FROM counties_current)
)
