WITH /*panel*/,
f AS (
    SELECT t.*, tr_raw.tracker_kind,
           last_value(total IGNORE NULLS) OVER (PARTITION BY t.location_id ORDER BY t.rmonth) AS ff
    FROM tr t JOIN tr_raw USING (location_id, rmonth)
), g AS (
    SELECT *, CASE WHEN lag(ff) OVER w IS NOT DISTINCT FROM ff AND row_number() OVER w > 1 THEN 0 ELSE 1 END AS chg
    FROM f WINDOW w AS (PARTITION BY location_id ORDER BY rmonth)
), r AS (
    SELECT *, sum(chg) OVER (PARTITION BY location_id ORDER BY rmonth) AS run FROM g
), days AS (
    SELECT *, (rmonth - min(rmonth) OVER (PARTITION BY location_id, run))::INTEGER AS days_repeated FROM r
)
SELECT location_id, rmonth AS report_month, total AS total_employed, days_repeated,
       CASE WHEN days_repeated <= CASE WHEN tracker_kind = 'care_home'
                 THEN CASE WHEN total >= 250 THEN 65 WHEN total >= 50 THEN 125 WHEN total >= 10 THEN 155 ELSE 370 END
                 ELSE CASE WHEN total >= 50 THEN 65 WHEN total >= 10 THEN 125 ELSE 250 END END
            THEN total END AS cleaned
FROM days
