WITH t AS (
    SELECT location_id, tracker_kind, submitted_at,
           date_trunc('month', strptime(report_date, '%Y-%m-%d'))::DATE AS report_month,
           TRY_CAST(trim(nurses_employed) AS INTEGER) AS n,
           TRY_CAST(trim(care_workers_employed) AS INTEGER) AS c,
           TRY_CAST(trim(non_care_workers_employed) AS INTEGER) AS nc,
           TRY_CAST(trim(agency_staff) AS INTEGER) AS a,
           TRY_CAST(trim(service_users) AS INTEGER) AS su
    FROM tracker_returns
    QUALIFY row_number() OVER (PARTITION BY location_id, report_month ORDER BY submitted_at DESC) = 1
), b AS (
    SELECT location_id, report_month, tracker_kind,
           CASE WHEN n BETWEEN 0 AND 1000 THEN n END AS nurses_employed,
           CASE WHEN c BETWEEN 0 AND 1000 THEN c END AS care_workers_employed,
           CASE WHEN nc BETWEEN 0 AND 1000 THEN nc END AS non_care_workers_employed,
           CASE WHEN a BETWEEN 0 AND 1000 THEN a END AS agency_staff,
           CASE WHEN su BETWEEN 0 AND 1000 THEN su END AS service_users,
           submitted_at
    FROM t
)
SELECT location_id, report_month, tracker_kind, nurses_employed, care_workers_employed,
       non_care_workers_employed, agency_staff, service_users,
       nurses_employed + care_workers_employed + non_care_workers_employed AS total_employed, submitted_at
FROM b
