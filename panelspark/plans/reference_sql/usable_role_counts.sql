WITH /*panel*/,
records AS (
    SELECT establishment_id, strptime(import_date, '%Y%m%d')::DATE AS d, TRY_CAST(trim(main_job_role) AS INTEGER) AS role_code, count(*) AS n
    FROM worker_records GROUP BY ALL
),
accounts AS (SELECT DISTINCT establishment_id, d FROM records),
rows AS (
    SELECT p.location_id, p.snapshot_date, c.role_code, c.job_group,
           CASE WHEN a.d IS NOT NULL AND p.workplace_posts IS NOT NULL THEN coalesce(r.n, 0) END AS raw_count
    FROM panel p CROSS JOIN role_codes c
    LEFT JOIN accounts a ON a.establishment_id = p.establishment_id AND a.d = p.workplace_date
    LEFT JOIN records r ON r.establishment_id = p.establishment_id AND r.d = p.workplace_date AND r.role_code = c.role_code
),
judged AS (
    SELECT *, sum(raw_count) FILTER (job_group = 'Direct care') OVER w AS care,
           sum(raw_count) FILTER (job_group IN ('Managerial', 'Regulated professions')) OVER w AS managing
    FROM rows WINDOW w AS (PARTITION BY location_id, snapshot_date)
)
SELECT location_id, snapshot_date, role_code, raw_count,
       CASE WHEN care > 0 AND managing > 0 THEN raw_count END AS worker_count,
       CASE WHEN raw_count IS NULL THEN 'missing_raw_data' WHEN care > 0 AND managing > 0 THEN 'populated'
            ELSE 'missing_direct_care_or_managers_and_professionals' END AS filter_rule
FROM judged
