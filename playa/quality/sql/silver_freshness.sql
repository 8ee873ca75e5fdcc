-- uses: weather_silver_append, drought_history_load
SELECT (SELECT max(date) FROM weather_silver_append) AS latest_weather_date,
       (SELECT max(map_date) FROM drought_history_load) AS latest_map_date
