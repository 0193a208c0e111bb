-- Credit-only customer-ratio shred for 2025-03-31 (rule R-CREDIT).
WITH src AS (
  SELECT * FROM proc_inst_data
  WHERE as_of_date = DATE '2025-03-31' AND product_code IN ('LOAN_VAR', 'CREDIT_CARD')
    AND (coalesce(balance, 0) <> 0 OR coalesce(interest_income, 0) <> 0)
), lkp AS (
  SELECT customer_id AS l_cust, target_org_unit_id AS l_target, CAST(ratio AS DECIMAL(20,6)) AS l_ratio
  FROM ref_static_allocation
  WHERE status = 'APPROVED' AND (as_of_date IS NULL OR as_of_date = DATE '2025-03-31')
)
SELECT as_of_date, 'CREDIT' AS entry_type, CAST(NULL AS VARCHAR) AS financial_element,
       'R-CREDIT' AS allocation_id, coalesce(account_id, '') AS source_account_id,
       coalesce(customer_id, '') AS customer_id, coalesce(product_code, '') AS product_code,
       coalesce(org_unit_id, '') AS source_org_unit_id, coalesce(org_unit_id, '') AS target_org_unit_id,
       coalesce(transaction_number, '') AS transaction_number, balance AS source_balance,
       -round(balance * l_ratio, 6) AS allocated_balance,
       -round(coalesce(interest_income, 0) * l_ratio, 6) AS allocated_income,
       l_ratio AS ratio_applied, false AS is_orphan
FROM src JOIN lkp ON src.customer_id = lkp.l_cust
UNION ALL
SELECT as_of_date, 'DEBIT', NULL, 'R-CREDIT', coalesce(account_id, ''), coalesce(customer_id, ''),
       coalesce(product_code, ''), coalesce(org_unit_id, ''), coalesce(org_unit_id, ''),
       coalesce(transaction_number, ''), balance, balance, coalesce(interest_income, 0), 1, true
FROM src WHERE NOT EXISTS (SELECT 1 FROM lkp WHERE lkp.l_cust = src.customer_id)
