WITH /*panel*/,
acc AS (SELECT loc, wdate, count(DISTINCT establishment_id) AS n FROM wp WHERE loc IS NOT NULL GROUP BY ALL),
s AS (
    SELECT location_id, snapshot_date, local_authority,
           (SELECT max(wdate) FROM wp_dates WHERE wdate <= snap.snapshot_date) AS aligned_date
    FROM snap WHERE registration_status = 'Registered'
), c AS (
    SELECT s.local_authority, s.snapshot_date, coalesce(acc.n, 0) > 0 AS covered
    FROM s LEFT JOIN acc ON acc.loc = s.location_id AND acc.wdate = s.aligned_date
), g AS (
    SELECT local_authority, snapshot_date, count(*) AS places, count(*) FILTER (WHERE covered) AS covered,
           count(*) FILTER (WHERE covered) / count(*) AS coverage
    FROM c GROUP BY ALL
)
SELECT *, coverage - lag(coverage) OVER (PARTITION BY local_authority ORDER BY snapshot_date) AS coverage_change FROM g
