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
    SELECT p.*, m.m, (p.snapshot_date - DATE '1970-01-01') AS t FROM panel p
    JOIN model m ON m.care_home IS NOT DISTINCT FROM p.care_home AND m.snapshot_date = p.snapshot_date
),
ends AS (
    SELECT location_id, care_home,
           arg_min(snapshot_date, snapshot_date) FILTER (WHERE tracker_total_employed IS NOT NULL) AS tf,
           arg_min(tracker_total_employed, snapshot_date) FILTER (WHERE tracker_total_employed IS NOT NULL) AS vf,
           arg_min(m, snapshot_date) FILTER (WHERE tracker_total_employed IS NOT NULL) AS mf,
           arg_max(snapshot_date, snapshot_date) FILTER (WHERE tracker_total_employed IS NOT NULL) AS tl,
           arg_max(tracker_total_employed, snapshot_date) FILTER (WHERE tracker_total_employed IS NOT NULL) AS vl,
           arg_max(m, snapshot_date) FILTER (WHERE tracker_total_employed IS NOT NULL) AS ml
    FROM pm GROUP BY ALL
),
nb AS (
    SELECT pm.*,
           last_value(CASE WHEN tracker_total_employed IS NOT NULL THEN t END IGNORE NULLS) OVER wb AS t0,
           last_value(tracker_total_employed IGNORE NULLS) OVER wb AS v0,
           first_value(CASE WHEN tracker_total_employed IS NOT NULL THEN t END IGNORE NULLS) OVER wa AS t1,
           first_value(tracker_total_employed IGNORE NULLS) OVER wa AS v1
    FROM pm
    WINDOW wb AS (PARTITION BY location_id, care_home ORDER BY snapshot_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           wa AS (PARTITION BY location_id, care_home ORDER BY snapshot_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT nb.location_id, nb.snapshot_date, nb.care_home,
       coalesce(nb.tracker_total_employed::DOUBLE,
                CASE WHEN nb.snapshot_date > e.tl AND e.ml <> 0 THEN e.vl * nullif(nb.m, 0) / e.ml
                     WHEN nb.snapshot_date < e.tf AND e.mf <> 0 THEN e.vf * nullif(nb.m, 0) / e.mf END,
                CASE WHEN nb.tracker_total_employed IS NULL AND t0 IS NOT NULL AND t1 IS NOT NULL
                     THEN v0 + (v1 - v0) * (t - t0)::DOUBLE / (t1 - t0) END)::FLOAT AS imputed
FROM nb LEFT JOIN ends e ON e.location_id = nb.location_id AND e.care_home IS NOT DISTINCT FROM nb.care_home
