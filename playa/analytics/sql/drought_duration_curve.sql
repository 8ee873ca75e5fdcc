-- uses: panel_by_full_code
WITH weeks AS (
    SELECT fips, this.map_date, this.dsci, before.dsci AS before, next.dsci AS next
    FROM panel_by_full_code this
    LEFT JOIN (SELECT fips, map_date + 7 AS map_date, dsci FROM panel_by_full_code) before USING (fips, map_date)
    LEFT JOIN (SELECT fips, map_date - 7 AS map_date, dsci FROM panel_by_full_code) next USING (fips, map_date)
    WHERE this.dsci >= 300
), episodes AS (
    SELECT quarter(onset.map_date)::INTEGER AS start_quarter,
           ((finish.map_date - onset.map_date) // 7 + 1)::INTEGER AS week_count,
           finish.next IS NULL AS ongoing
    FROM (FROM weeks WHERE before < 300) onset
    ASOF JOIN (FROM weeks WHERE next IS NULL OR next < 300) finish
      ON onset.fips = finish.fips AND onset.map_date <= finish.map_date
), endings AS (
    SELECT start_quarter, week_count, count(*) AS ended,
           (SELECT count(*) FROM episodes longer
            WHERE longer.start_quarter = e.start_quarter AND longer.week_count > e.week_count) AS continued
    FROM episodes e
    WHERE NOT ongoing
    GROUP BY start_quarter, week_count
)
SELECT *, product(continued / (continued + ended)) OVER (PARTITION BY start_quarter ORDER BY week_count)
           AS share_lasting_longer
FROM endings
