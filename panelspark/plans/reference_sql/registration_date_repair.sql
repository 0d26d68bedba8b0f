WITH d AS (
    SELECT location_id, strptime(import_date, '%Y%m%d')::DATE AS import_date,
           try_strptime(registration_date, '%Y%m%d')::DATE AS registration_date
    FROM registry_deltas
), f AS (
    SELECT *, min(import_date) OVER (PARTITION BY location_id) AS first_import FROM d
), v AS (
    SELECT *, CASE WHEN registration_date <= first_import THEN registration_date END AS valid FROM f
)
SELECT location_id, import_date, registration_date,
       coalesce(valid, min(valid) OVER (PARTITION BY location_id), first_import) AS imputed_registration_date
FROM v
