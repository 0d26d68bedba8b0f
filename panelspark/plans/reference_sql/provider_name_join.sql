WITH p AS (
    SELECT provider_id, provider_name, brand_id FROM provider_deltas
    QUALIFY row_number() OVER (PARTITION BY provider_id ORDER BY strptime(import_date, '%Y%m%d') DESC) = 1
)
SELECT r.location_id, strptime(r.import_date, '%Y%m%d')::DATE AS import_date, r.provider_id, p.provider_name, p.brand_id
FROM registry_deltas r LEFT JOIN p ON p.provider_id = r.provider_id
