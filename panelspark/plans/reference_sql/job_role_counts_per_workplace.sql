WITH g AS (SELECT DISTINCT establishment_id, strptime(import_date, '%Y%m%d')::DATE AS import_date FROM worker_records),
c AS (
    SELECT establishment_id, strptime(import_date, '%Y%m%d')::DATE AS import_date,
           TRY_CAST(trim(main_job_role) AS INTEGER) AS role_code, count(*) AS n
    FROM worker_records GROUP BY ALL
)
SELECT g.establishment_id, g.import_date, r.role_code, coalesce(c.n, 0) AS worker_count
FROM g CROSS JOIN (SELECT DISTINCT role_code FROM role_codes) r
LEFT JOIN c ON c.establishment_id = g.establishment_id AND c.import_date = g.import_date AND c.role_code = r.role_code
