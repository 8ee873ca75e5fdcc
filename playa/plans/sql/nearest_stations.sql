-- uses: counties_current
WITH distances AS (
    SELECT county_name, station_id,
           round(2 * 6371 * asin(least(1, sqrt(
               pow(sin(radians(latitude - lat) / 2), 2)
               + cos(radians(lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - lon) / 2), 2)
           ))), 6) AS distance_km
    FROM (SELECT * FROM counties_current WHERE abs(lat) <= 90 AND abs(lon) <= 180)
    JOIN (SELECT * FROM stations WHERE abs(latitude) <= 90 AND abs(longitude) <= 180)
      ON latitude BETWEEN lat - 1 AND lat + 1
)
SELECT county_name,
       (row_number() OVER (PARTITION BY county_name ORDER BY distance_km, station_id))::INTEGER AS station_rank,
       station_id, distance_km
FROM distances
WHERE distance_km <= 35
QUALIFY station_rank <= 4
