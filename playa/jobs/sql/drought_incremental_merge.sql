-- uses: clean_drought_deliveries, drought_silver_upsert
WITH merged AS (
    SELECT DISTINCT ON (fips, map_date) *
    FROM clean_drought_deliveries
    ORDER BY landed_at DESC, dsci DESC, county DESC, state DESC
)
SELECT m.county, m.state, m.fips, m.dsci, m.map_date, m.year,
       CASE WHEN s.fips IS NULL THEN 'inserted'
            WHEN s.dsci <> m.dsci OR s.county <> m.county OR s.state <> m.state THEN 'updated'
            ELSE 'unchanged' END AS merge_result
FROM merged m LEFT JOIN drought_silver_upsert s ON s.fips = m.fips AND s.map_date = m.map_date
