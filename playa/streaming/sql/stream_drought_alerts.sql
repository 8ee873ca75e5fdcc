-- uses: clean_drought_deliveries
WITH counting AS (
    SELECT *
    FROM clean_drought_deliveries
    WHERE object_key IS NULL AND dsci BETWEEN 0 AND 500
    QUALIFY coalesce(map_date > max(map_date) OVER (
        PARTITION BY fips ORDER BY landed_at, map_date, dsci DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
), signals AS (
    SELECT fips, map_date, if(dsci >= 300, 'enter', 'leave') AS alert, dsci, landed_at
    FROM counting
    WHERE dsci >= 300 OR dsci < 200
)
SELECT * FROM signals QUALIFY alert <> lag(alert, 1, 'leave') OVER (PARTITION BY fips ORDER BY map_date)
