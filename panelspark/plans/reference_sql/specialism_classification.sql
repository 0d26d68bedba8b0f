WITH d AS (
    SELECT location_id, strptime(import_date, '%Y%m%d')::DATE AS import_date,
           coalesce(list_transform(specialisms, lambda s: s.name), []) AS names
    FROM registry_deltas
)
SELECT location_id, import_date,
       CASE WHEN list_contains(names, 'Dementia') THEN CASE WHEN len(names) = 1 THEN 'specialist' ELSE 'generalist' END ELSE 'other' END AS specialism_dementia,
       CASE WHEN list_contains(names, 'Learning disabilities') THEN CASE WHEN len(names) = 1 THEN 'specialist' ELSE 'generalist' END ELSE 'other' END AS specialism_learning_disabilities,
       CASE WHEN list_contains(names, 'Mental health') THEN CASE WHEN len(names) = 1 THEN 'specialist' ELSE 'generalist' END ELSE 'other' END AS specialism_mental_health
FROM d
