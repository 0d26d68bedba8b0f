WITH covered AS (/*coverage_merge*/),
steps AS (
    SELECT local_authority, snapshot_date, in_workplace_data AS now,
           coalesce(lag(in_workplace_data) OVER (PARTITION BY location_id ORDER BY snapshot_date), false) AS before
    FROM covered
),
monthly AS (
    SELECT local_authority, snapshot_date, count(*) FILTER (now AND NOT before) AS gains, count(*) FILTER (before AND NOT now) AS losses
    FROM steps GROUP BY ALL
)
SELECT local_authority, snapshot_date, gains - losses AS accounts_change, gains AS new_registrations,
       sum(gains) OVER (PARTITION BY local_authority, year(snapshot_date) ORDER BY snapshot_date) AS new_registrations_ytd
FROM monthly
