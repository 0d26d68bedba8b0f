WITH w AS (SELECT DISTINCT worker_id, establishment_id, strptime(import_date, '%Y%m%d')::DATE AS d FROM worker_records),
dates AS (SELECT d, lead(d) OVER (ORDER BY d) AS n FROM (SELECT DISTINCT d FROM w)),
now AS (
    SELECT a.establishment_id, a.d, n,
           EXISTS (FROM w b WHERE b.worker_id = a.worker_id AND b.d = n AND b.establishment_id = a.establishment_id) AS stays,
           EXISTS (FROM w b WHERE b.worker_id = a.worker_id AND b.d = n) AS anywhere
    FROM w a JOIN dates USING (d) WHERE n IS NOT NULL
),
new AS (
    SELECT b.establishment_id, dates.d, count(*) AS size,
           count(*) FILTER (NOT EXISTS (FROM w a WHERE a.worker_id = b.worker_id AND a.d = dates.d AND a.establishment_id = b.establishment_id)) AS joiners
    FROM w b JOIN dates ON b.d = dates.n GROUP BY ALL
)
SELECT establishment_id, d AS import_date, n AS next_import_date, count(*) AS workers, count(*) FILTER (stays) AS stayers,
       count(*) FILTER (anywhere AND NOT stays) AS movers, count(*) FILTER (NOT anywhere) AS leavers, any_value(joiners) AS joiners,
       count(*) FILTER (NOT stays) / count(*) AS turnover_rate
FROM now JOIN new USING (establishment_id, d)
GROUP BY establishment_id, d, n
