WITH lags AS (
    SELECT date_trunc('month', obs_time::DATE)::DATE AS month_start,
           (min(fetched_at)::DATE - obs_time::DATE)::INTEGER AS lag
    FROM county_weather
    WHERE county_name IS NOT NULL
    GROUP BY county_name, obs_time::DATE
)
SELECT month_start, count(*) AS county_days, count(*) FILTER (lag > 10) AS late_days,
       list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag,
       list(lag ORDER BY lag)[(99 * count(*) + 99) // 100] AS p99_lag,
       max(lag) AS max_lag
FROM lags
GROUP BY month_start
