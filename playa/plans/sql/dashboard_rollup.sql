-- uses: county_week_panel
SELECT CASE grouping(year, state, fips) WHEN 0 THEN 'county' WHEN 1 THEN 'state' WHEN 3 THEN 'year' ELSE 'all' END
           AS level,
       year, state, fips,
       count(*) AS county_weeks,
       count(DISTINCT fips) AS county_count,
       avg(dsci) AS mean_dsci,
       max(dsci) AS max_dsci,
       avg(precipitation) AS mean_weekly_precipitation,
       avg(temperature) AS mean_temperature
FROM (SELECT *, year(map_date)::INTEGER AS year FROM county_week_panel)
GROUP BY ROLLUP (year, state, fips)
HAVING count(*) > 0
