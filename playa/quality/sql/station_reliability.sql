-- uses: nearest_stations, station_days_imperial
WITH days AS (
    SELECT station_id, date, lead(date, 1, date + 1) OVER (PARTITION BY station_id ORDER BY date) - date - 1 AS gap
    FROM station_days_imperial
)
SELECT id AS station_id, id IN (SELECT station_id FROM stations) AS listed,
       (SELECT count(*) FROM nearest_stations n WHERE n.station_id = id) AS counties_served,
       (SELECT count(*) FROM nearest_stations n WHERE n.station_id = id AND station_rank = 1) AS nearest_for,
       count(date) AS day_count, min(date) AS first_date, max(date) AS last_date,
       max(date) - min(date) + 1 - count(date) AS missing_days, max(gap)::INTEGER AS longest_gap_days
FROM (SELECT station_id AS id FROM stations UNION SELECT station_id FROM days)
LEFT JOIN days ON days.station_id = id
GROUP BY id
