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
), s AS (
    SELECT counts.*, CASE WHEN svc.ms = '1' THEN 'Care home with nursing' WHEN svc.ms = '2' THEN 'Care home without nursing'
                          ELSE 'Community' END AS service
    FROM counts LEFT JOIN svc USING (establishment_id, import_date)
), rates AS (SELECT DISTINCT * FROM status_rates)
SELECT s.establishment_id, s.import_date, s.role_code,
       worker_count * permanent AS permanent_posts, worker_count * temporary AS temporary_posts,
       worker_count * bank_or_pool AS bank_or_pool_posts, worker_count * agency AS agency_posts,
       worker_count * other AS other_posts, worker_count * permanent + worker_count * temporary AS permanent_and_temporary
FROM s LEFT JOIN rates r ON r.service = s.service AND r.role_code = s.role_code
