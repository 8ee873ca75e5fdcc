SELECT obs_time::DATE AS date, count(*) AS row_count
FROM county_weather
WHERE obs_time >= TIMESTAMP '2026-04-14'
GROUP BY 1
ORDER BY 1
