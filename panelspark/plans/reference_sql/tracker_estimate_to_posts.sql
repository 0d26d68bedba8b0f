WITH /*panel*/,
c AS (SELECT * FROM panel WHERE care_home = 'N'),
r AS (
    SELECT sum(workplace_posts) FILTER (WHERE workplace_posts IS NOT NULL AND tracker_total_employed > 0)
         / sum(tracker_total_employed) FILTER (WHERE workplace_posts IS NOT NULL AND tracker_total_employed > 0) AS ratio
    FROM c
), t AS (
    SELECT c.*, CASE WHEN tracker_total_employed IS NOT NULL AND snapshot_date >= DATE '2021-05-01'
                     THEN greatest(tracker_total_employed * r.ratio, 1.0) END AS tracker_posts
    FROM c, r
)
SELECT location_id, snapshot_date, tracker_posts, coalesce(workplace_posts, tracker_posts) AS estimate,
       CASE WHEN workplace_posts IS NOT NULL THEN 'workplace' WHEN tracker_posts IS NOT NULL THEN 'tracker' END AS estimate_source
FROM t
