-- uses: accepted_county_rows
SELECT DISTINCT ON (county_name) county_name, state, geoid, lat, lon, aland
FROM (SELECT * FROM accepted_county_rows QUALIFY snapshot_at = max(snapshot_at) OVER (PARTITION BY state))
WHERE county_name IS NOT NULL
ORDER BY state, geoid NULLS LAST, lat NULLS LAST, lon NULLS LAST, aland NULLS LAST
