-- Every pair of different counties whose centre points are at most 50 km apart, in both directions.
-- uses: counties_current
WITH points AS (SELECT * FROM counties_current WHERE abs(lat) <= 90 AND abs(lon) <= 180)
SELECT a.county_name, b.county_name AS neighbour
FROM points a JOIN points b ON b.lat BETWEEN a.lat - 1 AND a.lat + 1 AND a.county_name <> b.county_name
WHERE round(2 * 6371 * asin(least(1, sqrt(
          pow(sin(radians(b.lat - a.lat) / 2), 2)
          + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
      ))), 6) <= 50
