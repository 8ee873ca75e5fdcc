SELECT object_key,
       regexp_extract(object_key, '(?s)^(.*)/', 1) AS folder,
       try_strptime(regexp_extract(object_key, '(?:^|/)(\d{8}_\d{6})_data\.zip$', 1), '%Y%m%d_%H%M%S') AS file_date,
       last_modified::DATE AS ingest_date,
       octet_length(payload) AS size_bytes,
       sha256(payload) AS sha256,
       coalesce(payload = lag(payload) OVER (PARTITION BY folder ORDER BY last_modified, object_key), false)
           AS same_as_previous
FROM county_archives
