SELECT worker_id, establishment_id, try_strptime(import_date, '%Y%m%d')::DATE AS import_date, trim(main_job_role) AS main_job_role,
       NULLIF(trim(employment_status), '') AS employment_status, TRY_CAST(trim(contracted_hours) AS DOUBLE) AS contracted_hours,
       try_strptime(trim(start_date), '%d/%m/%Y')::DATE AS start_date, last_updated
FROM worker_records
