SELECT location_id, return_type, try_strptime(submission_date, '%d-%b-%y')::DATE AS submission_date,
       year(try_strptime(submission_date, '%d-%b-%y'))::INTEGER AS submission_year,
       people_directly_employed, staff_leavers, staff_vacancies, number_of_beds,
       coalesce(lower(trim(domiciliary_care)) = 'yes', false) AS domiciliary_care, status
FROM annual_returns
