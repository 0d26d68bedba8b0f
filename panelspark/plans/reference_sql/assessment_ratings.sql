WITH latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY import_date DESC, last_updated DESC NULLS LAST) AS rn FROM assessment_deltas)
    WHERE rn = 1 AND location_type = 'Social Care Org'
),
a AS (SELECT location_id, unnest(assessments) AS a FROM latest),
checked AS (
    SELECT *, CASE WHEN len(list_filter(a.ratings.overall, lambda o: o.rating IS NOT NULL)) > 0 THEN error('guard: place-wide rating') END AS guard FROM a
),
s AS (SELECT location_id, a.published_at AS published_at, guard, unnest(a.ratings.service_groups) AS s FROM checked),
labels AS (
    SELECT location_id, published_at, s, s.rating AS overall_rating, list_filter(s.key_questions, lambda q: q.name = 'Safe')[1].rating AS safe,
           list_filter(s.key_questions, lambda q: q.name = 'Well-led')[1].rating AS well_led, list_filter(s.key_questions, lambda q: q.name = 'Caring')[1].rating AS caring,
           list_filter(s.key_questions, lambda q: q.name = 'Responsive')[1].rating AS responsive, list_filter(s.key_questions, lambda q: q.name = 'Effective')[1].rating AS effective
    FROM s WHERE guard IS NULL AND s IS NOT NULL
),
known AS (
    SELECT location_id, published_at, s,
           CASE WHEN COLUMNS('rating$|safe|well_led|caring|responsive|effective') NOT IN ('No rating', 'Insufficient evidence to rate', 'Not yet rated', 'Not rated', 'Insufficient evidence', 'Not applicable')
                THEN COLUMNS('rating$|safe|well_led|caring|responsive|effective') END
    FROM labels
)
SELECT DISTINCT location_id, left(sha256(location_id), 20) AS location_hash, try_strptime(published_at, '%Y-%m-%d %H:%M:%S')::DATE AS published_date,
       s.plan_id AS plan_id, s.title AS title, try_strptime(s.assessment_date, '%Y-%m-%d')::DATE AS assessment_date, s.plan_status AS plan_status,
       s.name AS service_group, s.status AS current_or_historic, overall_rating, safe, well_led, caring, responsive, effective
FROM known WHERE coalesce(overall_rating, safe, well_led, caring, responsive, effective) IS NOT NULL
