WITH /*panel*/,
returns AS (
    SELECT location_id, submission_date, max(people_directly_employed) AS people FROM (/*clean_annual_returns*/) WHERE care_home = 'N' GROUP BY ALL
),
p AS (
    SELECT panel.location_id, snapshot_date, workplace_posts, r.people
    FROM panel ASOF LEFT JOIN returns r ON r.location_id = panel.location_id AND r.submission_date <= panel.snapshot_date
    WHERE care_home = 'N'
),
u AS (
    SELECT location_id, snapshot_date,
           CASE WHEN workplace_posts IS DISTINCT FROM lag(workplace_posts) OVER w THEN workplace_posts END AS known_posts,
           CASE WHEN people IS DISTINCT FROM lag(people) OVER w THEN people END AS people
    FROM p WINDOW w AS (PARTITION BY location_id ORDER BY snapshot_date)
),
ratio AS (SELECT sum(known_posts) / sum(people) AS ratio FROM u WHERE known_posts > 0 AND people > 0 AND known_posts / people >= 0.75),
r AS (SELECT u.*, people * ratio AS return_posts FROM u, ratio),
c AS (
    SELECT *, last_value(known_posts IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS carried,
           max(snapshot_date) FILTER (known_posts IS NOT NULL) OVER (PARTITION BY location_id) AS last_known,
           max(snapshot_date) FILTER (return_posts IS NOT NULL) OVER (PARTITION BY location_id) AS last_return
    FROM r WINDOW w AS (PARTITION BY location_id ORDER BY snapshot_date)
),
s AS (
    SELECT *, CASE WHEN last_known + INTERVAL 2 YEAR < last_return AND abs(return_posts - carried) > 100
                    AND abs(return_posts - carried) > (return_posts + carried) / 4 THEN return_posts ELSE known_posts END AS posts
    FROM c
)
SELECT location_id, snapshot_date, known_posts, return_posts, CASE WHEN count(posts) OVER (PARTITION BY location_id) = 0 THEN return_posts ELSE posts END AS posts
FROM s
