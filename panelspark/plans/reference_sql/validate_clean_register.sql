WITH flat AS (/*registry_delta_flatten*/),
filled AS (/*registry_fill_over_time*/),
types AS (
    SELECT location_id, strptime(import_date, '%Y%m%d')::DATE AS import_date, location_type FROM registry_deltas
    QUALIFY row_number() OVER (PARTITION BY location_id, import_date ORDER BY last_updated DESC) = 1
),
p AS (
    SELECT f.location_id, f.provider_id, f.specialisms_offered, f.activities_offered, f.registered_manager_names, x.care_home, x.number_of_beds, x.services_offered
    FROM flat f JOIN filled x USING (location_id, import_date) JOIN types t USING (location_id, import_date)
    WHERE registration_status = 'Registered' AND location_type = 'Social Care Org'
),
counts AS (
    SELECT count(*) FILTER (provider_id IS NULL) AS provider_complete, count(*) FILTER (services_offered IS NULL) AS services_complete,
           count(*) FILTER (activities_offered IS NULL) AS activities_complete,
           count(*) FILTER (len(list_filter(list_concat(services_offered, specialisms_offered, activities_offered, registered_manager_names),
                                            lambda n: n IS NULL OR n = '')) > 0) AS names_filled,
           count(*) FILTER (length(location_id) NOT BETWEEN 3 AND 14) AS location_id_length, count(*) FILTER (length(provider_id) NOT BETWEEN 3 AND 14) AS provider_id_length,
           count(*) FILTER (coalesce(care_home, '') NOT IN ('Y', 'N')) AS care_home_in_set, count(*) FILTER (number_of_beds < 0) AS beds_min,
           CASE WHEN count(DISTINCT care_home) = 2 THEN 0 ELSE 1 END::BIGINT AS care_home_values
    FROM p
)
SELECT rule, failing_rows, failing_rows = 0 AS passed FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME rule VALUE failing_rows)
