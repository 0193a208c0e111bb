-- Every model with every date and product held, for each component: the rule in force and its approved rates.
WITH held AS (SELECT as_of_date, product_code, count(*) AS instruments, sum(balance) AS balance FROM proc_inst_data GROUP BY ALL
), wanted AS (
  SELECT m.ftp_model_id, h.*, c.component
  FROM (SELECT DISTINCT ftp_model_id FROM ftp_model_rule) m, held h, (VALUES ('COF'), ('LP'), ('CLP'), ('BUF')) c(component)
), ruled AS (
  SELECT w.*, (SELECT max(id) FROM ftp_model_rule r WHERE r.is_active AND r.ftp_model_id = w.ftp_model_id
               AND r.product_code = w.product_code AND r.component = w.component) AS rule_id
  FROM wanted w
), counted AS (
  SELECT u.rule_id, u.as_of_date, count(*) AS rates
  FROM (SELECT DISTINCT rule_id, as_of_date FROM ruled) u JOIN ftp_model_rule r ON r.id = u.rule_id
  JOIN ref_interest_rate i ON i.status = 'APPROVED' AND i.interest_rate_code = r.rate_code AND i.term = r.term AND i.term_mult = r.term_mult
    AND i.effective_date <= u.as_of_date
    AND i.effective_date >= CASE r.avg_period_mult WHEN 'M' THEN u.as_of_date - to_months(r.avg_period) WHEN 'Y' THEN u.as_of_date - to_years(r.avg_period)
                            ELSE u.as_of_date - to_days(r.avg_period) END
  GROUP BY ALL
)
SELECT ftp_model_id, as_of_date, product_code, component, CASE WHEN rule_id IS NULL THEN 'NO_RULE' ELSE 'NO_RATE' END AS reason,
       rule_id, instruments, balance
FROM ruled LEFT JOIN counted USING (rule_id, as_of_date) WHERE rates IS NULL
