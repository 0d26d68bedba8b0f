WITH /*panel*/,
classes AS (SELECT DISTINCT care_home, snapshot_date FROM panel)
SELECT c.care_home, c.snapshot_date,
       (SELECT avg(p.tracker_total_employed) FROM panel p
        WHERE p.care_home IS NOT DISTINCT FROM c.care_home
          AND p.snapshot_date > c.snapshot_date - INTERVAL 95 DAY AND p.snapshot_date <= c.snapshot_date) AS rolling_average
FROM classes c
