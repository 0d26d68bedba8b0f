WITH l AS (
    SELECT * FROM registry_deltas
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY strptime(import_date, '%Y%m%d') DESC, last_updated DESC) = 1
), h AS (SELECT location_id, unnest(historic_ratings) AS h FROM l),
f AS (
    SELECT DISTINCT location_id, try_strptime(h.report_date, '%Y-%m-%d')::DATE AS rating_date, h.overall_rating AS overall_rating,
           list_filter(h.key_questions, lambda q: q.name = 'Safe')[1].rating AS safe,
           list_filter(h.key_questions, lambda q: q.name = 'Well-led')[1].rating AS well_led,
           list_filter(h.key_questions, lambda q: q.name = 'Caring')[1].rating AS caring,
           list_filter(h.key_questions, lambda q: q.name = 'Responsive')[1].rating AS responsive,
           list_filter(h.key_questions, lambda q: q.name = 'Effective')[1].rating AS effective
    FROM h
)
SELECT * FROM f
