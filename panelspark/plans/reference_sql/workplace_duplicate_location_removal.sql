WITH w AS (
    SELECT establishment_id, strptime(import_date, '%Y%m%d')::DATE AS import_date, NULLIF(trim(location_id), '') AS location_id
    FROM workplace_returns
)
SELECT establishment_id, import_date, location_id FROM w
QUALIFY location_id IS NULL OR count(*) OVER (PARTITION BY location_id, import_date) = 1
