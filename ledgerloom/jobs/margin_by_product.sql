-- Transfer-pricing margin per month-end and product (model 1).
SELECT as_of_date, product_code, count(*) AS rows, sum(balance) AS balance_total,
       sum(coalesce(interest_income, 0)) AS income_total,
       sum(coalesce(cost_of_fund, 0) + coalesce(lp_amount, 0) + coalesce(clp_amount, 0) + coalesce(buffer_amount, 0)) AS charge_total,
       sum(coalesce(interest_income, 0)) - sum(coalesce(cost_of_fund, 0) + coalesce(lp_amount, 0) + coalesce(clp_amount, 0) + coalesce(buffer_amount, 0)) AS margin
FROM (
WITH inst AS (
  SELECT * FROM proc_inst_data 
), eff AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_code, component ORDER BY id DESC) AS rn
                 FROM ftp_model_rule WHERE ftp_model_id = 1 AND is_active) WHERE rn = 1
), w AS (
  SELECT DISTINCT e.id, e.product_code, e.component, e.rate_code, e.term, e.term_mult, d.as_of_date,
         CAST(CASE e.avg_period_mult
              WHEN 'M' THEN d.as_of_date - to_months(e.avg_period)
              WHEN 'Y' THEN d.as_of_date - to_years(e.avg_period)
              ELSE d.as_of_date - to_days(e.avg_period) END AS DATE) AS start_date
  FROM eff e JOIN (SELECT DISTINCT product_code, as_of_date FROM inst) d USING (product_code)
), wr AS (
  SELECT w.product_code, w.component, w.as_of_date, CASE WHEN count(r.rate) > 0 THEN CAST(sign(CAST(CAST(sum(r.rate) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * ((abs(CAST(CAST(sum(r.rate) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * 2 + count(r.rate)) // (2 * count(r.rate))) AS DECIMAL(38,0)) * 0.000001 END AS rate
  FROM w LEFT JOIN ref_interest_rate r
    ON r.status = 'APPROVED' AND r.interest_rate_code = w.rate_code AND r.term = w.term
   AND r.term_mult = w.term_mult AND r.effective_date BETWEEN w.start_date AND w.as_of_date
  GROUP BY w.product_code, w.component, w.as_of_date
), p AS (
  SELECT product_code, as_of_date,
         max(rate) FILTER (WHERE component = 'COF') AS cof, max(rate) FILTER (WHERE component = 'LP') AS lp,
         max(rate) FILTER (WHERE component = 'CLP') AS clp, max(rate) FILTER (WHERE component = 'BUF') AS buf
  FROM wr GROUP BY product_code, as_of_date
), j AS (
  SELECT i.*, p.cof, p.lp, p.clp, p.buf,
         CAST(day(last_day(i.as_of_date)) AS HUGEINT) AS dim,
         CASE WHEN (year(i.as_of_date) % 4 = 0 AND year(i.as_of_date) % 100 <> 0) OR year(i.as_of_date) % 400 = 0
              THEN 366 ELSE 365 END AS diy
  FROM inst i LEFT JOIN p ON i.product_code = p.product_code AND i.as_of_date = p.as_of_date
)
SELECT upload_batch_id, as_of_date, transaction_number, account_id, customer_id, product_code, org_unit_id,
       balance, interest_income,
       cof AS base_rate, CAST(sign((CAST(CAST(balance AS DECIMAL(38,6)) * 1000000 AS HUGEINT) * CAST(CAST(cof AS DECIMAL(38,6)) * 1000000 AS HUGEINT) * dim)) * ((abs((CAST(CAST(balance AS DECIMAL(38,6)) * 1000000 AS HUGEINT) * CAST(CAST(cof AS DECIMAL(38,6)) * 1000000 AS HUGEINT) * dim)) * 2 + (diy * 1000000)) // (2 * (diy * 1000000))) AS DECIMAL(38,0)) * 0.000001 AS cost_of_fund,
       lp AS lp_rate, CAST(sign((CAST(CAST(balance AS DECIMAL(38,6)) * 1000000 AS HUGEINT) * CAST(CAST(lp AS DECIMAL(38,6)) * 1000000 AS HUGEINT) * dim)) * ((abs((CAST(CAST(balance AS DECIMAL(38,6)) * 1000000 AS HUGEINT) * CAST(CAST(lp AS DECIMAL(38,6)) * 1000000 AS HUGEINT) * dim)) * 2 + (diy * 1000000)) // (2 * (diy * 1000000))) AS DECIMAL(38,0)) * 0.000001 AS lp_amount,
       clp AS clp_rate, CAST(sign((CAST(CAST(balance AS DECIMAL(38,6)) * 1000000 AS HUGEINT) * CAST(CAST(clp AS DECIMAL(38,6)) * 1000000 AS HUGEINT) * dim)) * ((abs((CAST(CAST(balance AS DECIMAL(38,6)) * 1000000 AS HUGEINT) * CAST(CAST(clp AS DECIMAL(38,6)) * 1000000 AS HUGEINT) * dim)) * 2 + (diy * 1000000)) // (2 * (diy * 1000000))) AS DECIMAL(38,0)) * 0.000001 AS clp_amount,
       buf AS buffer_rate, CAST(sign((CAST(CAST(balance AS DECIMAL(38,6)) * 1000000 AS HUGEINT) * CAST(CAST(buf AS DECIMAL(38,6)) * 1000000 AS HUGEINT) * dim)) * ((abs((CAST(CAST(balance AS DECIMAL(38,6)) * 1000000 AS HUGEINT) * CAST(CAST(buf AS DECIMAL(38,6)) * 1000000 AS HUGEINT) * dim)) * 2 + (diy * 1000000)) // (2 * (diy * 1000000))) AS DECIMAL(38,0)) * 0.000001 AS buffer_amount
FROM j
) priced
GROUP BY as_of_date, product_code
