-- The merged monthly place panel, as common table expressions ending in "panel".
d AS (
    SELECT location_id, strptime(import_date, '%Y%m%d')::DATE AS idate, last_updated,
           provider_id, registration_status, location_type, care_home, number_of_beds,
           postal_code, local_authority, dormancy, registration_date, services, regulated_activities
    FROM registry_deltas
),
d1 AS (
    SELECT * FROM d
    QUALIFY row_number() OVER (PARTITION BY location_id, idate ORDER BY last_updated DESC) = 1
),
snapshot_dates AS (SELECT DISTINCT idate AS snapshot_date FROM d),
snap AS (
    SELECT s.snapshot_date, x.*
    FROM snapshot_dates s JOIN d1 x ON x.idate <= s.snapshot_date
    QUALIFY row_number() OVER (PARTITION BY s.snapshot_date, x.location_id ORDER BY x.idate DESC) = 1
),
wp AS (
    SELECT establishment_id, strptime(import_date, '%Y%m%d')::DATE AS wdate,
           NULLIF(trim(location_id), '') AS loc,
           CASE WHEN trim(total_staff) = '999' THEN NULL ELSE TRY_CAST(trim(total_staff) AS INTEGER) END AS ts,
           TRY_CAST(trim(worker_records) AS INTEGER) AS wr
    FROM workplace_returns
),
wp_dates AS (SELECT DISTINCT wdate FROM wp),
wpu AS (
    SELECT *, CASE WHEN ts >= 1 THEN ts END AS t, CASE WHEN wr >= 1 THEN wr END AS w
    FROM wp WHERE loc IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY loc, wdate) = 1
),
wpp AS (
    SELECT loc, wdate, establishment_id, ts,
           CASE WHEN t = w AND w >= 3 THEN w::DOUBLE
                WHEN t >= 3 AND w >= 3 AND (abs(t - w) < 5 OR abs(t - w) / ((t + w) / 2.0) < 0.1) THEN (t + w) / 2.0
           END AS posts
    FROM wpu
),
tr_raw AS (
    SELECT location_id, tracker_kind,
           date_trunc('month', strptime(report_date, '%Y-%m-%d'))::DATE AS rmonth, submitted_at,
           TRY_CAST(trim(nurses_employed) AS INTEGER) AS n,
           TRY_CAST(trim(care_workers_employed) AS INTEGER) AS c,
           TRY_CAST(trim(non_care_workers_employed) AS INTEGER) AS nc
    FROM tracker_returns
    QUALIFY row_number() OVER (PARTITION BY location_id, rmonth ORDER BY submitted_at DESC) = 1
),
tr AS (
    SELECT location_id, rmonth,
           (CASE WHEN n BETWEEN 0 AND 1000 THEN n END)
         + (CASE WHEN c BETWEEN 0 AND 1000 THEN c END)
         + (CASE WHEN nc BETWEEN 0 AND 1000 THEN nc END) AS total
    FROM tr_raw
),
tr_dates AS (SELECT DISTINCT rmonth FROM tr),
base AS (
    SELECT s.*,
           (SELECT max(wdate) FROM wp_dates WHERE wdate <= s.snapshot_date) AS workplace_date,
           (SELECT max(rmonth) FROM tr_dates WHERE rmonth <= s.snapshot_date) AS tracker_month
    FROM snap s
    WHERE registration_status = 'Registered' AND location_type = 'Social Care Org'
),
panel AS (
    SELECT b.location_id, b.snapshot_date, b.care_home, b.number_of_beds, b.provider_id, b.regulated_activities,
           CASE WHEN list_contains(list_transform(b.services, lambda s: s.name), 'Care home with nursing') THEN 'care_home_with_nursing'
                WHEN list_contains(list_transform(b.services, lambda s: s.name), 'Care home without nursing') THEN 'care_home_only'
                ELSE 'non_residential' END AS service,
           b.workplace_date, p.establishment_id, p.ts AS total_staff, p.posts AS workplace_posts,
           b.tracker_month, t.total AS tracker_total_employed
    FROM base b
    LEFT JOIN wpp p ON p.loc = b.location_id AND p.wdate = b.workplace_date
    LEFT JOIN tr t ON t.location_id = b.location_id AND t.rmonth = b.tracker_month
)
