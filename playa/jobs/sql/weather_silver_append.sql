-- uses: fetched_county_days
SELECT * EXCLUDE (fetched_at, obs_time) FROM fetched_county_days
