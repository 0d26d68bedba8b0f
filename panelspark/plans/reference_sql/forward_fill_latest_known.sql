WITH /*panel*/,
last_known AS (
    SELECT location_id, max(snapshot_date) AS l FROM panel WHERE tracker_total_employed IS NOT NULL GROUP BY location_id
),
lv AS (
    SELECT k.location_id, k.l, p.tracker_total_employed AS v
    FROM last_known k JOIN panel p ON p.location_id = k.location_id AND p.snapshot_date = k.l
)
SELECT p.location_id, p.snapshot_date, p.tracker_total_employed,
       CASE WHEN lv.l IS NULL THEN p.tracker_total_employed
            WHEN p.snapshot_date <= lv.l THEN p.tracker_total_employed
            WHEN p.snapshot_date - lv.l <= CASE WHEN lv.v < 10 THEN 250 WHEN lv.v < 50 THEN 125 ELSE 65 END THEN lv.v
       END AS filled
FROM panel p LEFT JOIN lv ON lv.location_id = p.location_id
