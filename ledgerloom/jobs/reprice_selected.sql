WITH rules AS (
  SELECT * FROM ftp_model_rule WHERE ftp_model_id = 2 AND is_active
  QUALIFY row_number() OVER (PARTITION BY product_code, component ORDER BY id DESC) = 1),
windows AS (
  SELECT *, (DATE '2025-06-30' - CASE avg_period_mult WHEN 'M' THEN to_months(avg_period) WHEN 'Y' THEN to_years(avg_period)
                                 ELSE to_days(avg_period) END)::DATE AS start_date FROM rules),
rates AS (
  SELECT w.product_code, w.component, floor(sum(r.rate) * 1000000 / count(*) + 0.5) / 1000000 AS rate
  FROM windows w JOIN ref_interest_rate r
    ON r.status = 'APPROVED' AND r.interest_rate_code = w.rate_code AND r.term = w.term AND r.term_mult = w.term_mult
   AND r.effective_date BETWEEN w.start_date AND DATE '2025-06-30'
  GROUP BY ALL),
wide AS (
  SELECT product_code, max(rate) FILTER (component = 'COF')::DECIMAL(18,6) AS cof, max(rate) FILTER (component = 'LP')::DECIMAL(18,6) AS lp,
         max(rate) FILTER (component = 'CLP')::DECIMAL(18,6) AS clp, max(rate) FILTER (component = 'BUF')::DECIMAL(18,6) AS buf
  FROM rates GROUP BY 1),
source AS (
  SELECT *, product_code IN ('LOAN_FIXED', 'LOAN_VAR', 'MORTGAGE') AND balance >= 100000 AS chosen
  FROM proc_inst_data WHERE as_of_date = DATE '2025-06-30')
SELECT upload_batch_id, as_of_date, transaction_number, account_id, customer_id, s.product_code, org_unit_id, balance, interest_income,
       CASE WHEN chosen THEN cof ELSE base_rate END AS base_rate,
       CASE WHEN chosen THEN round(balance::DECIMAL(20,6) * cof::DECIMAL(10,6) * 30 / 365, 6) ELSE cost_of_fund END AS cost_of_fund,
       CASE WHEN chosen THEN lp ELSE lp_rate END AS lp_rate,
       CASE WHEN chosen THEN round(balance::DECIMAL(20,6) * lp::DECIMAL(10,6) * 30 / 365, 6) ELSE lp_amount END AS lp_amount,
       CASE WHEN chosen THEN clp ELSE clp_rate END AS clp_rate,
       CASE WHEN chosen THEN round(balance::DECIMAL(20,6) * clp::DECIMAL(10,6) * 30 / 365, 6) ELSE clp_amount END AS clp_amount,
       CASE WHEN chosen THEN buf ELSE buffer_rate END AS buffer_rate,
       CASE WHEN chosen THEN round(balance::DECIMAL(20,6) * buf::DECIMAL(10,6) * 30 / 365, 6) ELSE buffer_amount END AS buffer_amount
FROM source s LEFT JOIN wide USING (product_code)
