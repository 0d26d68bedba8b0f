WITH /*panel*/,
k AS (SELECT count(*) AS c FROM panel GROUP BY location_id, snapshot_date HAVING count(*) > 1)
SELECT rule, failing_rows, failing_rows = 0 AS passed FROM (
    SELECT 'row_count' AS rule, abs((SELECT count(*) FROM panel) - (SELECT count(*) FROM base))::BIGINT AS failing_rows
    UNION ALL SELECT 'key_unique', coalesce((SELECT sum(c) FROM k), 0)::BIGINT
    UNION ALL SELECT 'care_home_complete', count(*) FILTER (WHERE care_home IS NULL) FROM panel
    UNION ALL SELECT 'care_home_in_set', count(*) FILTER (WHERE care_home IS NOT NULL AND care_home NOT IN ('Y', 'N')) FROM panel
    UNION ALL SELECT 'beds_min', count(*) FILTER (WHERE care_home = 'Y' AND number_of_beds < 1) FROM panel
    UNION ALL SELECT 'posts_min', count(*) FILTER (WHERE workplace_posts < 1) FROM panel
)
