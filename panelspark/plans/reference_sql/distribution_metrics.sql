WITH /*panel*/,
l AS (
    SELECT 'workplace' AS source, care_home, workplace_posts::DOUBLE AS x FROM panel WHERE workplace_posts IS NOT NULL
    UNION ALL
    SELECT 'tracker', care_home, tracker_total_employed::DOUBLE FROM panel WHERE tracker_total_employed IS NOT NULL
), m AS (SELECT source, care_home, avg(x) AS mu FROM l GROUP BY ALL),
c AS (
    SELECT l.source, l.care_home, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS sd,
           avg(power(x - mu, 2)) AS m2, avg(power(x - mu, 3)) AS m3, avg(power(x - mu, 4)) AS m4
    FROM l JOIN m ON m.source = l.source AND m.care_home IS NOT DISTINCT FROM l.care_home
    GROUP BY ALL
)
SELECT source, care_home, n, mean, CASE WHEN n >= 2 THEN sd END AS stddev,
       CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness,
       CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis
FROM c
