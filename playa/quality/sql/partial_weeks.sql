-- uses: gold_weekly, weather_silver_upsert
WITH calendar AS (
    SELECT county, map_date, map_date + unnest(range(7))::INTEGER AS day
    FROM (SELECT DISTINCT county, map_date FROM gold_weekly)
)
SELECT county, calendar.map_date, count(date)::INTEGER AS day_count,
       count(precipitation)::INTEGER AS precipitation_days,
       list(day ORDER BY day) FILTER (precipitation IS NULL) AS missing_dates
FROM calendar LEFT JOIN weather_silver_upsert ON county_name = county AND date = day
GROUP BY 1, 2
HAVING count(precipitation) < 7
