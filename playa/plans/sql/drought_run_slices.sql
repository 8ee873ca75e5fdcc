-- uses: drought_history_load
WITH requests AS (
    SELECT run_id,
           strftime(started_at::DATE - 1, '%m/%d/%Y') AS request_date,
           strftime(started_at, '%Y%m%d_%H%M%S') || '_data.json' AS file_name,
           date_trunc('week', started_at::DATE - 2)::DATE + 1 AS map_date
    FROM load_runs
    WHERE job_name = 'drought'
)
SELECT requests.*, count(fips) AS record_count, count(DISTINCT fips) AS county_count
FROM requests LEFT JOIN drought_history_load USING (map_date)
GROUP BY ALL
