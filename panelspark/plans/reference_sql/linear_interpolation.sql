WITH /*panel*/,
pts AS (
    SELECT location_id, snapshot_date, tracker_total_employed AS v, (snapshot_date - DATE '1970-01-01') AS t,
           last_value(CASE WHEN tracker_total_employed IS NOT NULL THEN snapshot_date - DATE '1970-01-01' END IGNORE NULLS)
               OVER (PARTITION BY location_id ORDER BY snapshot_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS t0,
           last_value(tracker_total_employed IGNORE NULLS)
               OVER (PARTITION BY location_id ORDER BY snapshot_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS v0,
           first_value(CASE WHEN tracker_total_employed IS NOT NULL THEN snapshot_date - DATE '1970-01-01' END IGNORE NULLS)
               OVER (PARTITION BY location_id ORDER BY snapshot_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS t1,
           first_value(tracker_total_employed IGNORE NULLS)
               OVER (PARTITION BY location_id ORDER BY snapshot_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS v1
    FROM panel
)
SELECT location_id, snapshot_date, v AS tracker_total_employed,
       CASE WHEN v IS NULL AND t0 IS NOT NULL AND t1 IS NOT NULL
            THEN v0 + (v1 - v0) * (t - t0)::DOUBLE / (t1 - t0) END AS interpolated
FROM pts
