-- uses: county_week_panel
SELECT month(map_date)::INTEGER AS month_no, dsci // 100 AS dsci_band, count(*) AS county_weeks,
       avg(precipitation) AS mean_precipitation,
       median(precipitation) AS median_precipitation,
       avg(temperature) AS mean_temperature
FROM county_week_panel
WHERE day_count = 7
GROUP BY 1, 2
