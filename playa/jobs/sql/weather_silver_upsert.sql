-- uses: fetched_county_days
SELECT * EXCLUDE (obs_time)
FROM fetched_county_days
WHERE county_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY county_name, date ORDER BY fetched_at DESC, obs_time DESC) = 1
