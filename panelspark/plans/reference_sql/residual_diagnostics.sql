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
), x AS (
    SELECT workplace_posts - tracker_posts AS residual, abs(workplace_posts - tracker_posts) AS a,
           abs(workplace_posts - tracker_posts) / tracker_posts AS p,
           (workplace_posts - tracker_posts) / sqrt(workplace_posts) AS s
    FROM t WHERE workplace_posts IS NOT NULL AND tracker_posts IS NOT NULL
)
SELECT count(*) AS rows, avg(a) AS avg_abs_residual, avg(p) AS avg_pct_residual, max(residual) AS max_residual,
       min(residual) AS min_residual,
       count(*) FILTER (WHERE a <= 10) / count(*) AS share_abs_le_10,
       count(*) FILTER (WHERE p <= 0.25) / count(*) AS share_pct_le_0_25,
       count(*) FILTER (WHERE abs(s) <= 1) / count(*) AS share_std_le_1,
       count(*) FILTER (WHERE a <= 10 OR p <= 0.25) / count(*) AS share_either
FROM x
