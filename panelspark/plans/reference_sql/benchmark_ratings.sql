WITH l AS (
    SELECT * FROM registry_deltas
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY strptime(import_date, '%Y%m%d') DESC, last_updated DESC) = 1
), cur AS (
    SELECT location_id, try_strptime(current_rating.report_date, '%Y-%m-%d')::DATE AS rating_date,
           current_rating.overall_rating AS o, current_rating.key_questions[1].rating AS s1,
           current_rating.key_questions[2].rating AS s2, current_rating.key_questions[3].rating AS s3,
           current_rating.key_questions[4].rating AS s4, current_rating.key_questions[5].rating AS s5
    FROM l WHERE current_rating IS NOT NULL
), h AS (SELECT location_id, unnest(historic_ratings) AS h FROM l),
hist AS (
    SELECT DISTINCT location_id, try_strptime(h.report_date, '%Y-%m-%d')::DATE AS rating_date, h.overall_rating AS o,
           list_filter(h.key_questions, lambda q: q.name = 'Safe')[1].rating AS s1,
           list_filter(h.key_questions, lambda q: q.name = 'Well-led')[1].rating AS s2,
           list_filter(h.key_questions, lambda q: q.name = 'Caring')[1].rating AS s3,
           list_filter(h.key_questions, lambda q: q.name = 'Responsive')[1].rating AS s4,
           list_filter(h.key_questions, lambda q: q.name = 'Effective')[1].rating AS s5
    FROM h
), u AS (
    SELECT *, 1 AS current_rating FROM cur UNION ALL SELECT *, 0 FROM hist
), n AS (
    SELECT location_id, rating_date, current_rating,
           CASE WHEN o NOT IN ('No rating', 'Insufficient evidence to rate', 'Not yet rated', 'Not rated', 'Insufficient evidence', 'Not applicable') THEN o END AS o,
           CASE WHEN s1 NOT IN ('No rating', 'Insufficient evidence to rate', 'Not yet rated', 'Not rated', 'Insufficient evidence', 'Not applicable') THEN s1 END AS s1,
           CASE WHEN s2 NOT IN ('No rating', 'Insufficient evidence to rate', 'Not yet rated', 'Not rated', 'Insufficient evidence', 'Not applicable') THEN s2 END AS s2,
           CASE WHEN s3 NOT IN ('No rating', 'Insufficient evidence to rate', 'Not yet rated', 'Not rated', 'Insufficient evidence', 'Not applicable') THEN s3 END AS s3,
           CASE WHEN s4 NOT IN ('No rating', 'Insufficient evidence to rate', 'Not yet rated', 'Not rated', 'Insufficient evidence', 'Not applicable') THEN s4 END AS s4,
           CASE WHEN s5 NOT IN ('No rating', 'Insufficient evidence to rate', 'Not yet rated', 'Not rated', 'Insufficient evidence', 'Not applicable') THEN s5 END AS s5
    FROM u
), k AS (
    SELECT DISTINCT * FROM n
    WHERE o IS NOT NULL OR s1 IS NOT NULL OR s2 IS NOT NULL OR s3 IS NOT NULL OR s4 IS NOT NULL OR s5 IS NOT NULL
), latest AS (
    SELECT * FROM k
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY rating_date DESC NULLS LAST, current_rating ASC) = 1
), cur_latest AS (SELECT * FROM latest WHERE current_rating = 1),
sc AS (
    SELECT *, (SELECT min(CASE lower(x) WHEN 'outstanding' THEN 4 WHEN 'good' THEN 3 WHEN 'requires improvement' THEN 2
                                   WHEN 'inadequate' THEN 1 ELSE 0 END)
               FROM unnest([coalesce(o, ''), coalesce(s1, ''), coalesce(s2, ''), coalesce(s3, ''), coalesce(s4, ''), coalesce(s5, '')]) t(x)) AS worst
    FROM cur_latest
), wp AS (
    SELECT DISTINCT NULLIF(trim(location_id), '') AS loc, establishment_id FROM workplace_returns
    WHERE strptime(import_date, '%Y%m%d') = (SELECT max(strptime(import_date, '%Y%m%d')) FROM workplace_returns)
)
SELECT sc.location_id, wp.establishment_id, sc.rating_date, sc.o AS overall_rating,
       CASE WHEN worst >= 3 THEN 1 ELSE 0 END AS good_and_outstanding
FROM sc LEFT JOIN wp ON wp.loc = sc.location_id
