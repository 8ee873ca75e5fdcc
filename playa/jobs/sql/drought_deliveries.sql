-- Every raw drought record, from the history (without object_key) and from the files, with its typed values.
-- uses: drought_json_scan
WITH deliveries AS (
    SELECT NULL AS object_key, * FROM drought_records
    UNION ALL BY NAME
    SELECT s.* EXCLUDE (corrupt), o.last_modified AS landed_at
    FROM drought_json_scan s JOIN drought_objects o USING (object_key)
    WHERE NOT corrupt
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(mapdate, ' '), '(?s)\d{4}-\d\d-\d\d([T ].*)?')
                 AND trim(mapdate, ' ') NOT LIKE '0000%'
                THEN try_cast(left(trim(mapdate, ' '), 10) AS DATE) END AS map_date,
           CASE WHEN regexp_full_match(trim(dsci, ' '), '[+-]?\d+(\.\d+)?')
                THEN try_cast(split_part(trim(dsci, ' '), '.', 1) AS INTEGER) END AS dsci_value
    FROM deliveries
)
SELECT *,
       CASE WHEN map_date IS NULL THEN 'mapdate'
            WHEN dsci_value IS NULL THEN 'dsci'
            WHEN state IS NULL THEN 'state'
            WHEN county IS NULL THEN 'county'
            WHEN fips IS NULL THEN 'fips'
            WHEN statisticstype IS NULL THEN 'statisticstype' END AS bad_field
FROM typed
