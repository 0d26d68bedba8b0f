WITH /*panel*/,
returns AS (SELECT location_id, avg(people_directly_employed) AS return_mean FROM (/*clean_annual_returns*/) GROUP BY location_id),
provider AS (/*provider_statistics*/),
f AS (
    SELECT p.*, s.locations, s.with_account, s.beds, s.return_count, s.return_sum, r.return_mean, coalesce(t.posts, p.workplace_posts)::DOUBLE AS posts
    FROM panel p JOIN provider s ON s.provider_id IS NOT DISTINCT FROM p.provider_id AND s.snapshot_date = p.snapshot_date
    LEFT JOIN returns r USING (location_id)
    LEFT JOIN account_totals t ON t.establishment_id = p.establishment_id AND strptime(t.import_date, '%Y%m%d')::DATE = p.workplace_date
),
hits AS (
    SELECT * FROM f
    WHERE locations > 1 AND with_account = 1
      AND CASE WHEN care_home = 'Y' THEN posts >= 25 AND ((number_of_beds > 0 AND posts >= 4 * number_of_beds) OR (beds > 0 AND posts >= 3 * beds))
               WHEN care_home = 'N' THEN posts >= 50 AND return_mean IS NOT NULL AND (posts / return_mean >= 2.5 OR (return_count > 1 AND posts / return_sum >= 1.5)) END
),
spans AS (SELECT location_id, min(snapshot_date) AS first_flagged, max(snapshot_date) AS last_flagged FROM hits GROUP BY location_id),
fixed AS (SELECT *, (SELECT min(snapshot_date) FROM panel p WHERE p.snapshot_date > last_flagged) AS fixed_date FROM spans)
SELECT h.location_id, provider_id, care_home, locations, number_of_beds, return_mean, posts,
       CASE WHEN fixed_date IS NULL THEN 'problem' ELSE 'fixed' END AS status, first_flagged, last_flagged, fixed_date
FROM fixed x JOIN hits h ON h.location_id = x.location_id AND h.snapshot_date = x.first_flagged
