-- uses: panel_by_full_code, accepted_county_rows
WITH latest AS (
    SELECT DISTINCT ON (fips) * FROM panel_by_full_code ORDER BY map_date DESC
), points AS (
    SELECT DISTINCT ON (fips) if(length(geoid) < 5, lpad(geoid, 5, '0'), geoid) AS fips, lat, lon
    FROM (FROM accepted_county_rows QUALIFY snapshot_at = max(snapshot_at) OVER (PARTITION BY state))
    WHERE abs(lat) <= 90 AND abs(lon) <= 180
    ORDER BY lat, lon
)
SELECT fips, latest.state, latest.county, latest.map_date, latest.dsci,
       max(latest.dsci - past.dsci) FILTER (past.map_date = latest.map_date - 28) AS dsci_change,
       avg((past.dsci < latest.dsci)::INTEGER) AS share_of_milder_weeks,
       sum(past.precipitation) FILTER (past.map_date > latest.map_date - 28) AS recent_precipitation,
       lat, lon
FROM latest
JOIN panel_by_full_code past USING (fips)
LEFT JOIN points USING (fips)
GROUP BY ALL
