WITH /*panel*/
SELECT snapshot_date, location_id, idate AS source_import_date, provider_id, registration_status,
       care_home, number_of_beds, postal_code, last_updated
FROM snap
