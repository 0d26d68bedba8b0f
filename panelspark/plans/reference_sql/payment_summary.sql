SELECT year,
       coalesce(sum(su_dpr_salt), 0)::FLOAT AS su_dpr_salt,
       coalesce(sum(su_dpr_year_end), 0)::FLOAT AS su_dpr_year_end,
       coalesce(sum(carer_dpr_year_end), 0)::FLOAT AS carer_dpr_year_end,
       coalesce(sum(dprs_adass), 0)::FLOAT AS dprs_adass,
       coalesce(sum(dprs_employing_staff_adass), 0)::FLOAT AS dprs_employing_staff_adass
FROM payment_returns GROUP BY year
