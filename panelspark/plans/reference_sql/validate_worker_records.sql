WITH w AS (
    SELECT *, trim(main_job_role) AS role, TRY_CAST(trim(contracted_hours) AS DOUBLE) AS h FROM worker_records
), k AS (SELECT count(*) AS c FROM worker_records GROUP BY worker_id, import_date HAVING count(*) > 1)
SELECT rule, failing_rows, failing_rows = 0 AS passed FROM (
    SELECT 'worker_id_complete' AS rule, count(*) FILTER (WHERE worker_id IS NULL) AS failing_rows FROM w
    UNION ALL SELECT 'establishment_id_complete', count(*) FILTER (WHERE establishment_id IS NULL) FROM w
    UNION ALL SELECT 'key_unique', coalesce((SELECT sum(c) FROM k), 0)::BIGINT
    UNION ALL SELECT 'role_in_set', count(*) FILTER (WHERE role <> '-1' AND role NOT IN (SELECT role_code::VARCHAR FROM role_codes)) FROM w
    UNION ALL SELECT 'status_in_set', count(*) FILTER (WHERE employment_status IS NOT NULL AND employment_status NOT IN ('Permanent', 'Temporary', 'Pool/Bank', 'Agency', 'Other')) FROM w
    UNION ALL SELECT 'hours_in_range', count(*) FILTER (WHERE contracted_hours IS NOT NULL AND trim(contracted_hours) <> '' AND (h IS NULL OR h < 0 OR h > 100)) FROM w
)
