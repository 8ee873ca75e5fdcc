-- uses: county_week_panel
WITH severe AS (
    SELECT *, map_date - 7 IS DISTINCT FROM lag(map_date) OVER (PARTITION BY fips ORDER BY map_date) AS begins
    FROM county_week_panel
    WHERE dsci >= 300
), dated AS (
    SELECT *, max(map_date) FILTER (begins) OVER (PARTITION BY fips ORDER BY map_date) AS start_date FROM severe
)
SELECT fips, start_date, max(map_date) AS end_date, count(*)::INTEGER AS week_count, max(dsci) AS peak_dsci,
       first(map_date ORDER BY dsci DESC, map_date) AS peak_date,
       sum(precipitation) AS precipitation,
       max(map_date) = max(last_week) AS ongoing
FROM dated JOIN (SELECT fips, max(map_date) AS last_week FROM county_week_panel GROUP BY fips) USING (fips)
GROUP BY fips, start_date
