-- uses: drought_silver_upsert, counties_current, county_neighbours
WITH RECURSIVE severe AS (
    SELECT DISTINCT map_date, county_name
    FROM drought_silver_upsert JOIN counties_current ON county = county_name
    WHERE dsci BETWEEN 300 AND 500 AND abs(lat) <= 90 AND abs(lon) <= 180
), reach(map_date, county_name, reached) AS (
    SELECT map_date, county_name, county_name FROM severe
    UNION
    SELECT r.map_date, r.county_name, n.neighbour
    FROM reach r
    JOIN county_neighbours n ON n.county_name = r.reached
    JOIN severe s ON s.map_date = r.map_date AND s.county_name = n.neighbour
)
SELECT map_date, county_name, min(reached) AS region_name, count(*) AS region_size
FROM reach
GROUP BY map_date, county_name
