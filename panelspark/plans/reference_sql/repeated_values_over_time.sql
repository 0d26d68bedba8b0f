WITH /*panel*/
SELECT location_id, rmonth AS report_month, total AS total_employed,
       CASE WHEN lag(total) OVER w IS NULL OR lag(total) OVER w <> total THEN total END AS total_employed_deduplicated
FROM tr WINDOW w AS (PARTITION BY location_id ORDER BY rmonth)
