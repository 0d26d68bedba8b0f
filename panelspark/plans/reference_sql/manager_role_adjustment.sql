WITH /*panel*/,
records AS (
    SELECT establishment_id, strptime(import_date, '%Y%m%d')::DATE AS d, TRY_CAST(trim(main_job_role) AS INTEGER) AS role_code, count(*) AS n
    FROM worker_records GROUP BY ALL
),
rows AS (
    SELECT p.location_id, p.snapshot_date, c.role_code, c.role_label, c.job_group, coalesce(r.n, 0)::DOUBLE AS posts,
           CASE WHEN len(list_filter(flatten(list_transform(p.regulated_activities, lambda a: coalesce(a.contacts, []))),
                         lambda k: k.given_name IS NOT NULL AND k.family_name IS NOT NULL)) > 0 THEN 1 ELSE 0 END AS known_managers
    FROM panel p CROSS JOIN role_codes c
    LEFT JOIN records r ON r.establishment_id = p.establishment_id AND r.d = p.workplace_date AND r.role_code = c.role_code
    WHERE (p.establishment_id, p.workplace_date) IN (SELECT (establishment_id, d) FROM records)
),
totals AS (
    SELECT *, job_group = 'Managerial' AND role_label != 'Registered Manager' AS other,
           sum(posts) FILTER (role_label = 'Registered Manager') OVER w - known_managers AS surplus,
           sum(posts) FILTER (job_group = 'Managerial' AND role_label != 'Registered Manager') OVER w AS total,
           count(*) FILTER (job_group = 'Managerial' AND role_label != 'Registered Manager') OVER w AS n
    FROM rows WINDOW w AS (PARTITION BY location_id, snapshot_date)
)
SELECT location_id, snapshot_date, role_code, posts, known_managers,
       CASE WHEN role_label = 'Registered Manager' THEN known_managers::DOUBLE
            WHEN other THEN greatest(posts + surplus * CASE WHEN total > 0 THEN posts / total ELSE 1 / n END, 0)
            ELSE posts END AS adjusted_posts
FROM totals
