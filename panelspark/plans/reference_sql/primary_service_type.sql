WITH d AS (
    SELECT location_id, strptime(import_date, '%Y%m%d')::DATE AS import_date,
           coalesce(list_transform(services, lambda s: s.name), []) AS names
    FROM registry_deltas
), c AS (
    SELECT *, CASE WHEN list_contains(names, 'Care home with nursing') THEN 'care_home_with_nursing'
                   WHEN list_contains(names, 'Care home without nursing') THEN 'care_home_only'
                   ELSE 'non_residential' END AS primary_service_type
    FROM d
)
SELECT location_id, import_date, primary_service_type,
       CASE WHEN primary_service_type = 'non_residential' THEN 'N' ELSE 'Y' END AS care_home_realigned
FROM c
