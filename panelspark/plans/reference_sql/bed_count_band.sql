SELECT location_id, import_date, number_of_beds,
       CASE WHEN care_home = 'N' THEN 0.0
            WHEN number_of_beds >= 50 THEN 8.0 WHEN number_of_beds >= 25 THEN 7.0 WHEN number_of_beds >= 20 THEN 6.0
            WHEN number_of_beds >= 15 THEN 5.0 WHEN number_of_beds >= 10 THEN 4.0 WHEN number_of_beds >= 5 THEN 3.0
            WHEN number_of_beds >= 3 THEN 2.0 WHEN number_of_beds >= 1 THEN 1.0 WHEN number_of_beds >= 0 THEN 0.0 END AS beds_band
FROM registry_deltas
