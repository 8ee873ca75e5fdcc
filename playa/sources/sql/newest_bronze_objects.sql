WITH objects AS (
    SELECT 'drought' AS source, object_key, last_modified, strlen(payload) AS size FROM drought_objects
    UNION ALL
    SELECT 'counties', object_key, last_modified, octet_length(payload) FROM county_archives
)
SELECT source,
       regexp_extract(object_key, '(?s)^(.*)/', 1) AS folder,
       first(object_key ORDER BY last_modified DESC, object_key DESC) AS object_key,
       max(last_modified) AS last_modified,
       count(*) AS object_count,
       count(*) FILTER (size = 0) AS empty_count,
       sum(size)::BIGINT AS total_bytes
FROM objects
GROUP BY 1, 2
