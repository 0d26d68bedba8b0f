WITH w AS (
    SELECT worker_id, establishment_id, strptime(import_date, '%Y%m%d')::DATE AS import_date, trim(main_job_role) AS role
    FROM worker_records
), k AS (
    SELECT worker_id, import_date, min(role) AS known FROM w WHERE role <> '-1' GROUP BY ALL
), r AS (
    SELECT w.*,
           (SELECT arg_max(known, k.import_date) FROM k WHERE k.worker_id = w.worker_id AND k.import_date < w.import_date) AS before,
           (SELECT arg_min(known, k.import_date) FROM k WHERE k.worker_id = w.worker_id AND k.import_date > w.import_date) AS after
    FROM w
)
SELECT worker_id, establishment_id, import_date,
       CASE WHEN role <> '-1' THEN role ELSE coalesce(before, after) END AS main_job_role
FROM r WHERE CASE WHEN role <> '-1' THEN role ELSE coalesce(before, after) END IS NOT NULL
