-- Day-count fraction per month-end of the instrument table.
SELECT as_of_date, CAST(day(last_day(as_of_date)) AS INTEGER) AS days_in_month,
       CAST(CASE WHEN (year(as_of_date) % 4 = 0 AND year(as_of_date) % 100 <> 0) OR year(as_of_date) % 400 = 0
            THEN 366 ELSE 365 END AS INTEGER) AS days_in_year,
       day(last_day(as_of_date)) / CASE WHEN (year(as_of_date) % 4 = 0 AND year(as_of_date) % 100 <> 0)
            OR year(as_of_date) % 400 = 0 THEN 366.0 ELSE 365.0 END AS fraction
FROM (SELECT DISTINCT as_of_date FROM proc_inst_data)
