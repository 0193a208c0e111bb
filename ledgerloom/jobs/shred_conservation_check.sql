-- Per-element conservation of the element shred for 2025-06-30 (rule R-SHRED).
WITH src AS (
  SELECT * FROM proc_inst_data
  WHERE as_of_date = DATE '2025-06-30'
    AND product_code IN ('LOAN_FIXED', 'MORTGAGE', 'DEPOSIT', 'SAVINGS')
    AND (coalesce(balance, 0) <> 0 OR coalesce(interest_income, 0) <> 0 OR coalesce(cost_of_fund, 0) <> 0
         OR coalesce(lp_amount, 0) <> 0 OR coalesce(clp_amount, 0) <> 0 OR coalesce(buffer_amount, 0) <> 0)
), el AS (
  SELECT src.customer_id, e.label, coalesce(CASE e.label WHEN 'BAL' THEN balance WHEN 'II' THEN interest_income
      WHEN 'COF' THEN cost_of_fund WHEN 'LP' THEN lp_amount WHEN 'CLP' THEN clp_amount
      ELSE buffer_amount END, 0) AS amount
  FROM src, (VALUES ('BAL'), ('II'), ('COF'), ('LP'), ('CLP'), ('BUF')) e(label)
), lkp AS (
  SELECT customer_id AS l_cust, CAST(ratio AS DECIMAL(20,6)) AS l_ratio FROM ref_static_allocation
  WHERE status = 'APPROVED' AND (as_of_date IS NULL OR as_of_date = DATE '2025-06-30')
), m AS (
  SELECT label, sum(round(amount * l_ratio, 6)) AS deb FROM el JOIN lkp ON el.customer_id = lkp.l_cust GROUP BY label
), o AS (
  SELECT label, sum(amount) AS orph FROM el
  WHERE NOT EXISTS (SELECT 1 FROM lkp WHERE lkp.l_cust = el.customer_id) GROUP BY label
), s AS (SELECT label, sum(amount) AS tot FROM el GROUP BY label)
SELECT s.label AS financial_element, s.tot AS source_total,
       coalesce(m.deb, 0) + coalesce(o.orph, 0) AS debit_total,
       -coalesce(m.deb, 0) AS credit_total,
       CAST(0 AS DECIMAL(18,6)) AS matched_net,
       coalesce(m.deb, 0) + coalesce(o.orph, 0) - s.tot AS ratio_gap
FROM s LEFT JOIN m USING (label) LEFT JOIN o USING (label)
