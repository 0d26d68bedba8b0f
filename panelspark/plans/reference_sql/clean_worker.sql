WITH w AS (
    SELECT worker_id, establishment_id, strptime(import_date, '%Y%m%d')::DATE AS import_date, trim(main_job_role) AS role,
           NULLIF(trim(employment_status), '') AS employment_status
    FROM worker_records
    WHERE (establishment_id, import_date) IN (SELECT DISTINCT establishment_id, import_date FROM workplace_returns)
), k AS (
    SELECT worker_id, import_date, min(role) AS known FROM w WHERE role <> '-1' GROUP BY ALL
), r AS (
    SELECT w.*,
           (SELECT arg_max(known, k.import_date) FROM k WHERE k.worker_id = w.worker_id AND k.import_date < w.import_date) AS before,
           (SELECT arg_min(known, k.import_date) FROM k WHERE k.worker_id = w.worker_id AND k.import_date > w.import_date) AS after
    FROM w
), x AS (
    SELECT *, TRY_CAST(CASE WHEN role <> '-1' THEN role ELSE coalesce(before, after) END AS INTEGER) AS role_code,
           CASE WHEN role <> '-1' THEN role ELSE coalesce(before, after) END AS resolved
    FROM r
)
SELECT x.worker_id, x.establishment_id, x.import_date, x.role_code, c.role_label, c.job_group, x.employment_status
FROM x LEFT JOIN role_codes c ON c.role_code = x.role_code
WHERE x.resolved IS NOT NULL
