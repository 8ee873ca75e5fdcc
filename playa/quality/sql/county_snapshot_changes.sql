-- uses: accepted_county_rows
WITH steps AS (
    SELECT state, snapshot_at, lag(snapshot_at) OVER (PARTITION BY state ORDER BY snapshot_at) AS earlier_at
    FROM (SELECT DISTINCT state, snapshot_at FROM accepted_county_rows)
    QUALIFY earlier_at IS NOT NULL
), counties AS (
    SELECT DISTINCT ON (state, snapshot_at, geoid) *
    FROM accepted_county_rows
    WHERE geoid IS NOT NULL
    ORDER BY county_name NULLS LAST, lat NULLS LAST, lon NULLS LAST
), compared AS (
    SELECT s.state, s.snapshot_at, geoid,
           CASE WHEN min(c.snapshot_at) = s.snapshot_at THEN 'added'
                WHEN max(c.snapshot_at) < s.snapshot_at THEN 'removed'
                WHEN count(DISTINCT [county_name]) > 1 THEN 'renamed'
                WHEN count(DISTINCT [lat, lon]) > 1 THEN 'moved' END AS change_type,
           max(county_name) FILTER (c.snapshot_at = s.earlier_at) AS old_name,
           max(county_name) FILTER (c.snapshot_at = s.snapshot_at) AS new_name
    FROM steps s JOIN counties c ON c.state = s.state AND c.snapshot_at IN (s.earlier_at, s.snapshot_at)
    GROUP BY 1, 2, 3
)
SELECT * FROM compared WHERE change_type IS NOT NULL
