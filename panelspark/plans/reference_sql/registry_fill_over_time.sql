WITH d AS (
    SELECT location_id, strptime(import_date, '%Y%m%d')::DATE AS import_date, care_home, number_of_beds,
           CASE WHEN len(services) > 0 THEN list_transform(services, lambda s: s.name) END AS services_offered, last_updated
    FROM registry_deltas
    QUALIFY row_number() OVER (PARTITION BY location_id, import_date ORDER BY last_updated DESC) = 1
)
SELECT location_id, import_date,
       coalesce(last_value(care_home IGNORE NULLS) OVER w1, first_value(care_home IGNORE NULLS) OVER w2) AS care_home,
       coalesce(last_value(number_of_beds IGNORE NULLS) OVER w1, first_value(number_of_beds IGNORE NULLS) OVER w2) AS number_of_beds,
       coalesce(last_value(services_offered IGNORE NULLS) OVER w1, first_value(services_offered IGNORE NULLS) OVER w2) AS services_offered
FROM d
WINDOW w1 AS (PARTITION BY location_id ORDER BY import_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       w2 AS (PARTITION BY location_id ORDER BY import_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
