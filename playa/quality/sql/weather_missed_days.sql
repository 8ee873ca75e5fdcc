SELECT obs_time::DATE AS date, count(*) AS reading_count, count(DISTINCT station_id) AS station_count
FROM station_days
WHERE NOT EXISTS (
    FROM load_runs
    WHERE job_name = 'weather' AND outcome = 'success'
      AND obs_time BETWEEN started_at - INTERVAL 10 DAY AND started_at - INTERVAL 9 DAY
)
GROUP BY ALL
