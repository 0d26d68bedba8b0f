WITH d AS (SELECT *, strptime(import_date, '%Y%m%d')::DATE AS idate FROM postcode_directory),
cur AS (
    SELECT postcode, idate AS current_import_date, local_authority AS current_local_authority,
           region AS current_region, icb_code AS current_icb_code
    FROM d WHERE idate = (SELECT max(idate) FROM d)
    QUALIFY row_number() OVER (PARTITION BY postcode ORDER BY local_authority) = 1
)
SELECT d.postcode, d.idate AS import_date, d.local_authority, d.region, d.icb_code, d.rural_urban,
       cur.current_import_date, cur.current_local_authority, cur.current_region, cur.current_icb_code
FROM d LEFT JOIN cur USING (postcode)
