WITH l AS (
    SELECT * FROM registry_deltas
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY strptime(import_date, '%Y%m%d') DESC, last_updated DESC) = 1
)
SELECT location_id, try_strptime(current_rating.report_date, '%Y-%m-%d')::DATE AS rating_date,
       current_rating.overall_rating AS overall_rating,
       current_rating.key_questions[1].rating AS safe, current_rating.key_questions[2].rating AS well_led,
       current_rating.key_questions[3].rating AS caring, current_rating.key_questions[4].rating AS responsive,
       current_rating.key_questions[5].rating AS effective
FROM l WHERE current_rating IS NOT NULL
