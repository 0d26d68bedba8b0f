WITH g AS (SELECT DISTINCT establishment_id, strptime(import_date, '%Y%m%d')::DATE AS import_date FROM worker_records),
c AS (
    SELECT establishment_id, strptime(import_date, '%Y%m%d')::DATE AS import_date,
           TRY_CAST(trim(main_job_role) AS INTEGER) AS role_code, count(*) AS n
    FROM worker_records GROUP BY ALL
), counts AS (
    SELECT g.establishment_id, g.import_date, r.role_code, coalesce(c.n, 0) AS worker_count
    FROM g CROSS JOIN (SELECT DISTINCT role_code FROM role_codes) r
    LEFT JOIN c ON c.establishment_id = g.establishment_id AND c.import_date = g.import_date AND c.role_code = r.role_code
), svc AS (
    SELECT establishment_id, strptime(import_date, '%Y%m%d')::DATE AS import_date, min(main_service) AS ms
    FROM workplace_returns GROUP BY ALL
), m AS (
    SELECT CASE WHEN svc.ms = '1' THEN 'care_home_with_nursing' WHEN svc.ms = '2' THEN 'care_home_only' ELSE 'community' END AS service_class,
           counts.import_date, counts.role_code, sum(worker_count) AS monthly
    FROM counts LEFT JOIN svc USING (establishment_id, import_date)
    GROUP BY ALL
), d AS (SELECT DISTINCT service_class, import_date FROM m),
r AS (
    SELECT d.service_class, d.import_date, m.role_code, sum(m.monthly)::BIGINT AS rolling_count
    FROM d JOIN m ON m.service_class = d.service_class AND m.import_date <= d.import_date
                 AND m.import_date > d.import_date - INTERVAL 6 MONTH
    GROUP BY ALL
)
SELECT *, CASE WHEN sum(rolling_count) OVER (PARTITION BY service_class, import_date) <> 0
               THEN rolling_count / sum(rolling_count) OVER (PARTITION BY service_class, import_date) END AS share
FROM r
