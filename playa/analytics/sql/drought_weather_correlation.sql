-- uses: county_week_panel
SELECT fips, measure, count(figure) AS week_count,
       CASE WHEN count(figure) >= 3 AND max(figure) - min(figure) > 1e-10
            THEN nullif(corr(dsci, figure), 'NaN') END AS correlation
FROM county_week_panel
UNPIVOT INCLUDE NULLS (figure FOR measure IN (precipitation, temperature, wind_speed, pressure))
GROUP BY fips, measure
