WITH r AS (SELECT DISTINCT strptime(import_date, '%Y%m%d')::DATE AS register_date FROM registry_deltas),
     w AS (SELECT DISTINCT strptime(import_date, '%Y%m%d')::DATE AS d FROM workplace_returns)
SELECT register_date, (SELECT max(d) FROM w WHERE d <= register_date) AS aligned_date FROM r
