WITH /*panel*/,
h AS (
    SELECT location_id, snapshot_date AS t, service, NULLIF(number_of_beds, 0) AS beds, workplace_posts / NULLIF(number_of_beds, 0) AS ratio,
           CASE WHEN number_of_beds >= 50 THEN 50 WHEN number_of_beds >= 25 THEN 25 WHEN number_of_beds >= 20 THEN 20
                WHEN number_of_beds >= 15 THEN 15 WHEN number_of_beds >= 10 THEN 10 WHEN number_of_beds >= 1 THEN 1 END AS band
    FROM panel WHERE care_home = 'Y'
),
m AS (SELECT d.t, (SELECT avg(ratio) FROM h WHERE h.t > d.t - 95 AND h.t <= d.t) AS m FROM (SELECT DISTINCT t FROM h) d),
k AS (
    SELECT h.*, m.m,
           last_value(CASE WHEN ratio IS NOT NULL THEN {'t': t, 'v': ratio, 'm': m.m} END IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p,
           first_value(CASE WHEN ratio IS NOT NULL THEN {'t': t, 'v': ratio, 'm': m.m} END IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS n
    FROM h JOIN m USING (t) WINDOW w AS (PARTITION BY location_id ORDER BY t)
),
i AS (
    SELECT *, CASE WHEN ratio IS NOT NULL THEN ratio
                   WHEN p IS NOT NULL AND n IS NOT NULL THEN p.v + (n.v - p.v) * (t - p.t) / (n.t - p.t)
                   WHEN p IS NOT NULL THEN p.v * m / p.m ELSE n.v * m / n.m END AS imputed
    FROM k
),
b AS (
    SELECT d.t, d.service, d.band, (SELECT avg(imputed) FROM i WHERE i.service = d.service AND i.band = d.band AND i.t > d.t - 95 AND i.t <= d.t) AS average
    FROM (SELECT DISTINCT t, service, band FROM i) d
)
SELECT location_id, i.t AS snapshot_date, i.service, i.band AS beds_band, ratio, imputed AS imputed_ratio, average AS band_average, average * beds AS posts
FROM i LEFT JOIN b ON b.t = i.t AND b.service = i.service AND b.band = i.band
