-- uses: gold_weekly
SELECT * FROM gold_weekly WHERE year(map_date) = 2025
