WITH files AS (
    SELECT object_key,
           CASE WHEN json_type(try_cast(payload AS JSON)) = 'ARRAY' THEN payload -> '$[*]' END AS records
    FROM drought_objects
), judged AS (
    SELECT *, coalesce(len(list_filter(records, lambda r: json_type(r) IS DISTINCT FROM 'OBJECT')) > 0, true) AS corrupt
    FROM files
)
SELECT object_key, corrupt,
       record ->> 'mapDate' AS mapdate,
       record ->> 'state' AS state,
       record ->> 'county' AS county,
       record ->> 'fips' AS fips,
       record ->> 'dsci' AS dsci,
       record ->> 'statisticsType' AS statisticstype
FROM (SELECT object_key, corrupt, unnest(if(corrupt, [NULL::JSON], records)) AS record FROM judged)
