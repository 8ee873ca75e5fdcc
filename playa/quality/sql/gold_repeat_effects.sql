-- uses: gold_as_appended, gold_weekly
SELECT a.county, a.map_date, a.dsci, if(k.dsci IS NULL, 'superseded', 'distorted') AS effect,
       a.weekly_percipitation AS precipitation_as_appended, k.weekly_percipitation AS precipitation_keyed
FROM gold_as_appended a
LEFT JOIN gold_weekly k ON a.county = k.county AND a.map_date = k.map_date AND a.dsci = k.dsci
WHERE k.dsci IS NULL OR round(a.weekly_percipitation, 8) IS DISTINCT FROM round(k.weekly_percipitation, 8)
