-- Customer-ratio shred per financial element for 2025-06-30 (rule R-SHRED).
WITH src0 AS (
  SELECT * FROM proc_inst_data
  WHERE as_of_date = DATE '2025-06-30'
    AND product_code IN ('LOAN_FIXED', 'MORTGAGE', 'DEPOSIT', 'SAVINGS')
    AND (coalesce(balance, 0) <> 0 OR coalesce(interest_income, 0) <> 0 OR coalesce(cost_of_fund, 0) <> 0
         OR coalesce(lp_amount, 0) <> 0 OR coalesce(clp_amount, 0) <> 0 OR coalesce(buffer_amount, 0) <> 0)
), src AS (
  SELECT *, row_number() OVER () AS rid FROM src0
), el AS (
  SELECT src.*, e.label, CAST(coalesce(CASE e.label WHEN 'BAL' THEN balance WHEN 'II' THEN interest_income
      WHEN 'COF' THEN cost_of_fund WHEN 'LP' THEN lp_amount WHEN 'CLP' THEN clp_amount
      ELSE buffer_amount END, 0) AS DECIMAL(18,6)) AS amount
  FROM src, (VALUES ('BAL'), ('II'), ('COF'), ('LP'), ('CLP'), ('BUF')) e(label)
), lkp AS (
  SELECT customer_id AS l_cust, target_org_unit_id AS l_target, CAST(ratio AS DECIMAL(20,6)) AS l_ratio
  FROM ref_static_allocation
  WHERE status = 'APPROVED' AND (as_of_date IS NULL OR as_of_date = DATE '2025-06-30')
), m AS (
  SELECT * FROM el JOIN lkp ON el.customer_id = lkp.l_cust
)
SELECT as_of_date, 'DEBIT' AS entry_type, label AS financial_element, 'R-SHRED' AS allocation_id,
       coalesce(account_id, '') AS source_account_id, coalesce(customer_id, '') AS customer_id,
       coalesce(product_code, '') AS product_code, coalesce(org_unit_id, '') AS source_org_unit_id,
       coalesce(l_target, '') AS target_org_unit_id, coalesce(transaction_number, '') AS transaction_number,
       amount AS source_balance, round(amount * l_ratio, 6) AS allocated_balance,
       CAST(0 AS DECIMAL(18,6)) AS allocated_income, l_ratio AS ratio_applied, false AS is_orphan
FROM m
UNION ALL
SELECT as_of_date, 'CREDIT', label, 'R-SHRED', 'GL_OFFSET_9000', coalesce(customer_id, ''),
       coalesce(product_code, ''), coalesce(org_unit_id, ''), coalesce(org_unit_id, ''),
       coalesce(transaction_number, ''), amount, -round(amount * l_ratio, 6), 0, l_ratio, false
FROM m
UNION ALL
SELECT as_of_date, 'DEBIT', label, 'R-SHRED', coalesce(account_id, ''), coalesce(customer_id, ''),
       coalesce(product_code, ''), coalesce(org_unit_id, ''), coalesce(org_unit_id, ''),
       coalesce(transaction_number, ''), amount, amount, 0, 1, true
FROM el WHERE NOT EXISTS (SELECT 1 FROM lkp WHERE lkp.l_cust = el.customer_id)
