-- uses: drought_silver_upsert, counties_current
SELECT state, map_date, count(*) AS county_count, count(area) AS weighted_count, avg(dsci) AS mean_dsci,
       sum(dsci * area::HUGEINT) / sum(area) AS weighted_dsci
FROM (
    SELECT *, (SELECT max(aland) FROM counties_current WHERE geoid = fips AND aland > 0) AS area
    FROM drought_silver_upsert
    WHERE dsci BETWEEN 0 AND 500
)
GROUP BY state, map_date
