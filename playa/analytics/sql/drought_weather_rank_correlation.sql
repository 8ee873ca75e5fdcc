-- uses: county_week_panel
WITH pairs AS (
    SELECT measure, dsci, round(reading, 6) AS figure
    FROM county_week_panel UNPIVOT (reading FOR measure IN (precipitation, temperature, wind_speed, pressure))
), ranks AS (
    SELECT measure,
           rank() OVER (PARTITION BY measure ORDER BY dsci)
               + (count(*) OVER (PARTITION BY measure, dsci) - 1) / 2 AS dsci_rank,
           rank() OVER (PARTITION BY measure ORDER BY figure)
               + (count(*) OVER (PARTITION BY measure, figure) - 1) / 2 AS figure_rank
    FROM pairs
)
SELECT measure, count(dsci_rank) AS week_count,
       CASE WHEN count(dsci_rank) >= 3 THEN nullif(corr(dsci_rank, figure_rank), 'NaN') END AS rank_correlation
FROM (VALUES ('precipitation'), ('temperature'), ('wind_speed'), ('pressure')) measures(measure)
LEFT JOIN ranks USING (measure)
GROUP BY measure
