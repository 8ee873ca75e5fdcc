-- The typed rows of every snapshot in which all coordinates are readable.
SELECT namelsad AS county_name, state, geoid,
       try_cast(intptlat AS DOUBLE) AS lat, try_cast(intptlon AS DOUBLE) AS lon, aland, snapshot_at
FROM county_attributes
QUALIFY bool_and(
    regexp_full_match(coalesce(intptlat, '0'), ' *[+-]?\d+(\.\d+)? *')
    AND regexp_full_match(coalesce(intptlon, '0'), ' *[+-]?\d+(\.\d+)? *')
) OVER (PARTITION BY state, snapshot_at)
