-- Window start of every rule at every month-end of the instrument table.
SELECT r.id, d.as_of_date,
       CAST(CASE r.avg_period_mult
            WHEN 'M' THEN d.as_of_date - to_months(r.avg_period)
            WHEN 'Y' THEN d.as_of_date - to_years(r.avg_period)
            ELSE d.as_of_date - to_days(r.avg_period) END AS DATE) AS start_date
FROM ftp_model_rule r, (SELECT DISTINCT as_of_date FROM proc_inst_data) d
