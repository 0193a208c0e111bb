-- Shred of instruments aggregated to (customer, product, org) for 2025-06-30 (rule R-AGG).
WITH g AS (
  SELECT as_of_date, customer_id, product_code, org_unit_id,
         sum(coalesce(balance, 0)) AS bal, sum(coalesce(interest_income, 0)) AS inc
  FROM proc_inst_data WHERE as_of_date = DATE '2025-06-30'
  GROUP BY as_of_date, customer_id, product_code, org_unit_id
), src AS (
  SELECT * FROM g WHERE bal <> 0 OR inc <> 0
), lkp AS (
  SELECT customer_id AS l_cust, target_org_unit_id AS l_target, CAST(ratio AS DECIMAL(20,6)) AS l_ratio
  FROM ref_static_allocation
  WHERE status = 'APPROVED' AND (as_of_date IS NULL OR as_of_date = DATE '2025-06-30')
), m AS (
  SELECT * FROM src JOIN lkp ON src.customer_id = lkp.l_cust
)
SELECT as_of_date, 'DEBIT' AS entry_type, CAST(NULL AS VARCHAR) AS financial_element,
       'R-AGG' AS allocation_id, 'AGGREGATED' AS source_account_id,
       coalesce(customer_id, '') AS customer_id, coalesce(product_code, '') AS product_code,
       coalesce(org_unit_id, '') AS source_org_unit_id, coalesce(l_target, '') AS target_org_unit_id,
       '' AS transaction_number, bal AS source_balance, round(bal * l_ratio, 6) AS allocated_balance,
       round(inc * l_ratio, 6) AS allocated_income, l_ratio AS ratio_applied, false AS is_orphan
FROM m
UNION ALL
SELECT as_of_date, 'CREDIT', NULL, 'R-AGG', 'AGGREGATED', coalesce(customer_id, ''),
       coalesce(product_code, ''), coalesce(org_unit_id, ''), coalesce(org_unit_id, ''), '',
       bal, -round(bal * l_ratio, 6), -round(inc * l_ratio, 6), l_ratio, false
FROM m
UNION ALL
SELECT as_of_date, 'DEBIT', NULL, 'R-AGG', 'AGGREGATED', coalesce(customer_id, ''),
       coalesce(product_code, ''), coalesce(org_unit_id, ''), coalesce(org_unit_id, ''), '',
       bal, bal, inc, 1, true
FROM src WHERE NOT EXISTS (SELECT 1 FROM lkp WHERE lkp.l_cust = src.customer_id)
