SELECT area, year, proportion_employing_staff,
       avg(proportion_employing_staff) OVER (PARTITION BY area ORDER BY year ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_mean
FROM payment_returns
