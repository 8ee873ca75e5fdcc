-- uses: county_week_panel
SELECT * EXCLUDE (code) REPLACE (code AS fips)
FROM (SELECT *, if(length(fips) < 5, lpad(fips, 5, '0'), fips) AS code FROM county_week_panel) coded
QUALIFY row_number() OVER (PARTITION BY code, map_date ORDER BY length(coded.fips) DESC) = 1
