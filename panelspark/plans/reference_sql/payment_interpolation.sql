WITH p AS (
    SELECT area, year, proportion_employing_staff AS v,
           last_value(CASE WHEN proportion_employing_staff IS NOT NULL THEN year END IGNORE NULLS)
               OVER (PARTITION BY area ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS y0,
           last_value(proportion_employing_staff IGNORE NULLS)
               OVER (PARTITION BY area ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS v0,
           first_value(CASE WHEN proportion_employing_staff IS NOT NULL THEN year END IGNORE NULLS)
               OVER (PARTITION BY area ORDER BY year ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS y1,
           first_value(proportion_employing_staff IGNORE NULLS)
               OVER (PARTITION BY area ORDER BY year ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS v1
    FROM payment_returns
)
SELECT area, year,
       CASE WHEN v IS NOT NULL THEN v
            WHEN y0 IS NOT NULL AND y1 IS NOT NULL THEN v0 + (v1 - v0) * (year - y0)::DOUBLE / (y1 - y0) END AS interpolated
FROM p
