SELECT location_id, (count(DISTINCT care_home) + max(CASE WHEN care_home IS NULL THEN 1 ELSE 0 END))::INTEGER AS status_count
FROM registry_deltas GROUP BY location_id
