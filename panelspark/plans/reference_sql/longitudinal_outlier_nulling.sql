WITH /*panel*/,
k AS (SELECT t.*, r.tracker_kind FROM tr t JOIN tr_raw r USING (location_id, rmonth)),
m AS (SELECT location_id, tracker_kind, median(total) AS med FROM k GROUP BY ALL),
dv AS (SELECT k.*, m.med, abs(k.total - m.med) AS dev FROM k LEFT JOIN m USING (location_id, tracker_kind)),
q AS (SELECT tracker_kind, quantile_cont(dev, 0.999) AS thr FROM dv WHERE dev IS NOT NULL GROUP BY ALL)
SELECT location_id, rmonth AS report_month, tracker_kind, total AS total_employed, med AS location_median,
       CASE WHEN dev <= thr THEN total END AS cleaned
FROM dv LEFT JOIN q USING (tracker_kind)
