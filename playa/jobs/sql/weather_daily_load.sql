-- uses: nearest_stations, fetched_station_days
WITH covered AS (
    SELECT DISTINCT ON (station_id, date) *
    FROM fetched_station_days
    WHERE EXISTS (
        SELECT 1 FROM load_runs
        WHERE job_name = 'weather' AND outcome = 'success'
          AND obs_time BETWEEN started_at - INTERVAL 10 DAY AND started_at - INTERVAL 9 DAY
    )
    ORDER BY fetched_at DESC, obs_time DESC
)
SELECT DISTINCT ON (county_name, date)
       covered.* EXCLUDE (station_id, fetched_at, obs_time),
       county_name,
       date_trunc('week', date - 1)::DATE + 1 AS map_date,
       year(date)::INTEGER AS year
FROM covered JOIN nearest_stations USING (station_id)
ORDER BY station_rank
