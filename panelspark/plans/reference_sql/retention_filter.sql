WITH d AS (SELECT DISTINCT strptime(import_date, '%Y%m%d')::DATE AS import_date FROM registry_deltas),
t AS (SELECT max(import_date) AS t FROM d),
c AS (SELECT make_date(year(t) - CASE WHEN month(t) < 4 THEN 1 ELSE 0 END, 4, 1) - INTERVAL 2 YEAR AS c FROM t)
SELECT import_date FROM d, c WHERE import_date >= c.c OR month(import_date) IN (1, 4, 7, 10)
