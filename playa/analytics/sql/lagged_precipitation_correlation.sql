-- uses: county_week_panel
WITH correlations AS (
    SELECT later.fips, lag_weeks, count(precipitation) AS pair_count,
           CASE WHEN count(precipitation) >= 3 AND max(precipitation) - min(precipitation) > 1e-10
                THEN nullif(corr(later.dsci, precipitation), 'NaN') END AS correlation
    FROM (SELECT fips, map_date, dsci, unnest(range(13))::INTEGER AS lag_weeks FROM county_week_panel) later
    LEFT JOIN county_week_panel earlier
      ON earlier.fips = later.fips AND earlier.map_date = later.map_date - 7 * lag_weeks
    GROUP BY 1, 2
)
SELECT *,
       correlation IS NOT NULL
       AND row_number() OVER (PARTITION BY fips ORDER BY round(correlation, 9) NULLS LAST, lag_weeks) = 1
           AS is_strongest
FROM correlations
