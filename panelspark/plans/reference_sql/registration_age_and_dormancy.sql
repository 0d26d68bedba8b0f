WITH /*panel*/
, first_seen AS (
    SELECT location_id, min(idate) AS first_import FROM d GROUP BY location_id
), valid AS (
    SELECT d.location_id, min(try_strptime(d.registration_date, '%Y%m%d')::DATE) AS min_valid
    FROM d JOIN first_seen f USING (location_id)
    WHERE try_strptime(d.registration_date, '%Y%m%d')::DATE <= f.first_import
    GROUP BY d.location_id
), aged AS (
    SELECT s.location_id, s.snapshot_date, s.dormancy,
           coalesce(CASE WHEN try_strptime(s.registration_date, '%Y%m%d')::DATE <= f.first_import
                         THEN try_strptime(s.registration_date, '%Y%m%d')::DATE END,
                    v.min_valid, f.first_import) AS reg
    FROM snap s JOIN first_seen f USING (location_id) LEFT JOIN valid v USING (location_id)
), prior AS (
    SELECT *, max(CASE WHEN dormancy = 'Y' THEN snapshot_date END) OVER (
               PARTITION BY location_id ORDER BY snapshot_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS last_dormant
    FROM aged
), steps AS (
    SELECT *,
           (year(snapshot_date) - year(reg)) * 12 + month(snapshot_date) - month(reg) AS reg_total,
           (year(snapshot_date) - year(last_dormant)) * 12 + month(snapshot_date) - month(last_dormant) AS dorm_total
    FROM prior
)
SELECT location_id, snapshot_date,
       CASE WHEN snapshot_date < reg THEN 1
            ELSE reg_total - CASE WHEN reg + to_months(reg_total) > snapshot_date THEN 1 ELSE 0 END + 1
       END::INTEGER AS months_registered,
       CASE WHEN dormancy = 'Y' THEN 1
            WHEN last_dormant IS NULL THEN NULL
            ELSE dorm_total - CASE WHEN last_dormant + to_months(dorm_total) > snapshot_date THEN 1 ELSE 0 END + 1
       END::INTEGER AS months_since_dormant
FROM steps
