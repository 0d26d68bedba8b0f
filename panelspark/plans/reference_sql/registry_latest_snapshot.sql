WITH d AS (
    SELECT *, strptime(import_date, '%Y%m%d')::DATE AS idate FROM registry_deltas
), last AS (
    SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY idate DESC, last_updated DESC) = 1
)
SELECT (SELECT max(idate) FROM d) AS snapshot_date, location_id, registration_status,
       try_strptime(deregistration_date, '%Y%m%d')::DATE AS deregistration_date, location_type
FROM last
