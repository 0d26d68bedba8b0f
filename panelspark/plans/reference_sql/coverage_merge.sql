WITH /*panel*/,
acc AS (
    SELECT loc, wdate, count(DISTINCT establishment_id) AS n FROM wp WHERE loc IS NOT NULL GROUP BY ALL
), s AS (
    SELECT location_id, snapshot_date, local_authority,
           (SELECT max(wdate) FROM wp_dates WHERE wdate <= snap.snapshot_date) AS aligned_date
    FROM snap WHERE registration_status = 'Registered'
)
SELECT s.location_id, s.snapshot_date, s.local_authority, s.aligned_date,
       coalesce(acc.n, 0) AS accounts, coalesce(acc.n, 0) > 0 AS in_workplace_data
FROM s LEFT JOIN acc ON acc.loc = s.location_id AND acc.wdate = s.aligned_date
