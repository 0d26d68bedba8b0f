WITH counts AS (/*job_role_counts_per_workplace*/),
moves(cutoff, source, receiver, fraction) AS (VALUES
    (DATE '2023-08-01', 'Deputy Manager', 'Care Worker', 0.2249), (DATE '2023-08-01', 'Deputy Manager', 'First Line Manager', 0.4689),
    (DATE '2023-08-01', 'Deputy Manager', 'Senior Care Worker', 0.3062), (DATE '2023-08-01', 'Team Leader', 'Care Worker', 0.3446),
    (DATE '2023-08-01', 'Team Leader', 'First Line Manager', 0.135), (DATE '2023-08-01', 'Team Leader', 'Senior Care Worker', 0.1749),
    (DATE '2023-08-01', 'Team Leader', 'Supervisor', 0.3455), (DATE '2023-08-01', 'Learning Lead', 'Other Non-Care', 1),
    (DATE '2024-06-01', 'Support Worker', 'Care Worker', 0.7219), (DATE '2024-06-01', 'Support Worker', 'Support and Outreach', 0.2537),
    (DATE '2024-06-01', 'Support Worker', 'Senior Care Worker', 0.0166), (DATE '2024-06-01', 'Support Worker', 'Activities Worker', 0.0078),
    (DATE '2024-06-01', 'Data Analyst', 'Other Non-Care', 1), (DATE '2024-06-01', 'Digital Support', 'Other Non-Care', 1),
    (DATE '2024-06-01', 'Software Developer', 'Other Non-Care', 1), (DATE '2024-06-01', 'Data Governance Manager', 'Other Managerial', 1),
    (DATE '2024-06-01', 'IT Manager', 'Other Managerial', 1), (DATE '2024-06-01', 'IT Service Manager', 'Other Managerial', 1)),
labelled AS (SELECT c.*, r.role_label FROM counts c JOIN role_codes r USING (role_code))
SELECT establishment_id, import_date, role_code, worker_count::DOUBLE AS posts,
       CASE WHEN EXISTS (FROM moves m WHERE m.source = l.role_label AND l.import_date < m.cutoff) THEN 0 ELSE worker_count END
       + coalesce((SELECT sum(o.worker_count * m.fraction) FROM labelled o JOIN moves m ON m.source = o.role_label
                   WHERE o.establishment_id = l.establishment_id AND o.import_date = l.import_date
                     AND m.receiver = l.role_label AND o.import_date < m.cutoff), 0) AS reallocated_posts
FROM labelled l
