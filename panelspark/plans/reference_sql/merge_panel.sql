WITH /*panel*/
SELECT location_id, snapshot_date, care_home, number_of_beds, workplace_date, establishment_id,
       total_staff, workplace_posts, tracker_month, tracker_total_employed
FROM panel
