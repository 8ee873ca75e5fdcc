-- uses: judged_readings
SELECT county_name, date, measure, value,
       CASE WHEN value < lowest THEN 'too_low'
            WHEN value > highest THEN 'too_high'
            WHEN measure = 'temperature_min' AND value > days_maximum THEN 'above_maximum' END AS fault
FROM judged_readings
WHERE fault IS NOT NULL
