SELECT location_id, tracker_kind, try_strptime(report_date, '%Y-%m-%d')::DATE AS report_date,
       TRY_CAST(trim(nurses_employed) AS INTEGER) AS nurses_employed,
       TRY_CAST(trim(care_workers_employed) AS INTEGER) AS care_workers_employed,
       TRY_CAST(trim(non_care_workers_employed) AS INTEGER) AS non_care_workers_employed,
       TRY_CAST(trim(agency_staff) AS INTEGER) AS agency_staff,
       TRY_CAST(trim(service_users) AS INTEGER) AS service_users,
       TRY_CAST(trim(hours_paid) AS INTEGER) AS hours_paid,
       TRY_CAST(trim(nurses_employed) AS INTEGER) + TRY_CAST(trim(care_workers_employed) AS INTEGER)
         + TRY_CAST(trim(non_care_workers_employed) AS INTEGER) AS total_employed,
       submitted_at
FROM tracker_returns
