WITH d AS (
    SELECT * FROM registry_deltas
    QUALIFY row_number() OVER (PARTITION BY location_id, import_date ORDER BY last_updated DESC) = 1
), c AS (
    SELECT location_id, import_date,
           flatten(list_transform(coalesce(regulated_activities, []), lambda a: coalesce(a.contacts, []))) AS contacts
    FROM d
), m AS (
    SELECT location_id, import_date,
           list_sort(list_distinct(list_transform(
               list_filter(contacts, lambda x: x.given_name IS NOT NULL AND x.family_name IS NOT NULL),
               lambda x: x.given_name || ' ' || x.family_name))) AS names
    FROM c
)
SELECT d.location_id, strptime(d.import_date, '%Y%m%d')::DATE AS import_date, provider_id, location_name,
       registration_status, try_strptime(registration_date, '%Y%m%d')::DATE AS registration_date,
       try_strptime(deregistration_date, '%Y%m%d')::DATE AS deregistration_date, care_home, number_of_beds, postal_code,
       CASE WHEN len(services) > 0 THEN list_transform(services, lambda s: s.name) END AS services_offered,
       CASE WHEN len(specialisms) > 0 THEN list_transform(specialisms, lambda s: s.name) END AS specialisms_offered,
       CASE WHEN len(regulated_activities) > 0 THEN list_transform(regulated_activities, lambda a: a.name) END AS activities_offered,
       CASE WHEN len(m.names) > 0 THEN m.names END AS registered_manager_names,
       last_updated
FROM d JOIN m ON m.location_id = d.location_id AND m.import_date = d.import_date
