WITH /*panel*/,
classes AS (SELECT DISTINCT care_home, snapshot_date FROM panel),
model AS (
    SELECT c.care_home, c.snapshot_date,
           (SELECT avg(p.tracker_total_employed) FROM panel p
            WHERE p.care_home IS NOT DISTINCT FROM c.care_home
              AND p.snapshot_date > c.snapshot_date - INTERVAL 95 DAY AND p.snapshot_date <= c.snapshot_date) AS m
    FROM classes c
),
pm AS (
    SELECT p.*, m.m FROM panel p
    JOIN model m ON m.care_home IS NOT DISTINCT FROM p.care_home AND m.snapshot_date = p.snapshot_date
),
ends AS (
    SELECT location_id,
           arg_min(snapshot_date, snapshot_date) FILTER (WHERE tracker_total_employed IS NOT NULL) AS tf,
           arg_min(tracker_total_employed, snapshot_date) FILTER (WHERE tracker_total_employed IS NOT NULL) AS vf,
           arg_min(m, snapshot_date) FILTER (WHERE tracker_total_employed IS NOT NULL) AS mf,
           arg_max(snapshot_date, snapshot_date) FILTER (WHERE tracker_total_employed IS NOT NULL) AS tl,
           arg_max(tracker_total_employed, snapshot_date) FILTER (WHERE tracker_total_employed IS NOT NULL) AS vl,
           arg_max(m, snapshot_date) FILTER (WHERE tracker_total_employed IS NOT NULL) AS ml
    FROM pm GROUP BY location_id
)
SELECT pm.location_id, pm.snapshot_date, pm.tracker_total_employed,
       CASE WHEN pm.snapshot_date > e.tl AND e.ml <> 0 THEN e.vl * nullif(pm.m, 0) / e.ml
            WHEN pm.snapshot_date < e.tf AND e.mf <> 0 THEN e.vf * nullif(pm.m, 0) / e.mf END AS extrapolated
FROM pm LEFT JOIN ends e ON e.location_id = pm.location_id
