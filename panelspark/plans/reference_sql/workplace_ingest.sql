SELECT establishment_id, try_strptime(trim(import_date), '%Y%m%d')::DATE AS import_date,
       CASE WHEN length(NULLIF(trim(location_id), '')) <= 14 THEN NULLIF(trim(location_id), '') END AS location_id,
       organisation_id,
       CASE trim(is_parent) WHEN '1' THEN true WHEN '0' THEN false END AS is_parent,
       NULLIF(trim(main_service), '') AS main_service,
       CASE WHEN trim(total_staff) = '999' THEN NULL ELSE TRY_CAST(trim(total_staff) AS INTEGER) END AS total_staff,
       TRY_CAST(trim(worker_records) AS INTEGER) AS worker_records,
       try_strptime(NULLIF(trim(last_updated), ''), '%d/%m/%Y')::DATE AS last_updated,
       try_strptime(NULLIF(trim(last_logged_in), ''), '%m/%d/%Y')::DATE AS last_logged_in,
       TRY_CAST(trim(jr07emp) AS INTEGER) AS jr07emp
FROM workplace_returns
