-- uses: weather_silver_upsert
WITH calendar AS (
    SELECT county_name, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM weather_silver_upsert
    GROUP BY county_name
), observed AS (
    SELECT county_name, date, temperature_average AS degrees
    FROM weather_silver_upsert
    WHERE temperature_average IS NOT NULL
)
SELECT c.county_name, c.date,
       CASE WHEN a.date = b.date THEN a.degrees
            WHEN b.date - a.date <= 8
            THEN (a.degrees * (b.date - c.date) + b.degrees * (c.date - a.date)) / (b.date - a.date)
       END AS temperature_average,
       CASE WHEN a.date = b.date THEN 'observed' WHEN b.date - a.date <= 8 THEN 'interpolated' ELSE 'missing' END
           AS origin
FROM calendar c
ASOF LEFT JOIN observed a ON c.county_name = a.county_name AND c.date >= a.date
ASOF LEFT JOIN observed b ON c.county_name = b.county_name AND c.date <= b.date
