WITH windows AS (
    SELECT run_id, started_at - INTERVAL 10 DAY AS window_start, started_at - INTERVAL 9 DAY AS window_end
    FROM load_runs
    WHERE job_name = 'weather'
)
SELECT windows.*, count(obs_time) AS row_count, count(DISTINCT county_name) AS county_count,
       count(DISTINCT obs_time::DATE) AS date_count
FROM windows LEFT JOIN county_weather ON obs_time BETWEEN window_start AND window_end
GROUP BY ALL
