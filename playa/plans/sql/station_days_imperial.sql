-- uses: fetched_station_days
SELECT * EXCLUDE (fetched_at, obs_time)
FROM fetched_station_days
QUALIFY row_number() OVER (PARTITION BY station_id, date ORDER BY fetched_at DESC, obs_time DESC) = 1
