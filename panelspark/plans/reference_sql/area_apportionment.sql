WITH dir AS (
    SELECT postcode, strptime(import_date, '%Y%m%d')::DATE AS release, local_authority, icb_code
    FROM postcode_directory
), guard AS (
    SELECT count(*) AS repeated FROM (
        SELECT release, postcode FROM dir GROUP BY release, postcode HAVING count(*) > 1
    )
), per_area AS (
    SELECT release, local_authority, count(*) AS n_la FROM dir GROUP BY release, local_authority
), shares AS (
    SELECT b.release, b.local_authority AS area, b.icb_code, b.n_icb / a.n_la AS share
    FROM (SELECT release, local_authority, icb_code, count(*) AS n_icb FROM dir GROUP BY ALL) b
    JOIN per_area a USING (release, local_authority)
), releases AS (SELECT DISTINCT release FROM dir), pay AS (
    SELECT p.area, p.year, p.dprs_employing_staff_adass,
           (SELECT max(release) FROM releases r WHERE r.release <= make_date(p.year + 1, 3, 31)) AS release
    FROM payment_returns p
)
SELECT p.area, p.year, s.icb_code, s.share, p.dprs_employing_staff_adass * s.share AS apportioned
FROM pay p LEFT JOIN shares s ON s.release = p.release AND s.area = p.area
WHERE (SELECT CASE WHEN repeated > 0 THEN error('guard: postcode repeated within a release') ELSE true END FROM guard)
