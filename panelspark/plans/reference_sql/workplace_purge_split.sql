WITH w AS (
    SELECT establishment_id, strptime(import_date, '%Y%m%d')::DATE AS import_date, organisation_id,
           trim(is_parent) = '1' AS parent,
           try_strptime(NULLIF(trim(last_updated), ''), '%d/%m/%Y')::DATE AS last_updated
    FROM workplace_returns
), o AS (
    SELECT *, max(last_updated) OVER (PARTITION BY organisation_id, import_date) AS org_last_updated FROM w
), p AS (
    SELECT *, CASE WHEN parent THEN org_last_updated ELSE last_updated END AS purge_date FROM o
)
SELECT establishment_id, import_date, organisation_id, org_last_updated, purge_date,
       coalesce(purge_date >= import_date - INTERVAL 24 MONTH, false) AS keep
FROM p
