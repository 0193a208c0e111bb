-- Debit-only ledger reclass by the ORG_RECLASS driver for 2025-06-30 (rule R-GLRC).
WITH src AS (
  SELECT * FROM proc_gl_data
  WHERE as_of_date = DATE '2025-06-30' AND coalesce(balance, 0) <> 0
), lkp AS (
  SELECT org_unit_id AS l_key, target_dim AS l_target, CAST(ratio AS DECIMAL(20,6)) AS l_ratio
  FROM ref_static_distribution
  WHERE driver_name = 'ORG_RECLASS' AND status = 'APPROVED'
    AND (as_of_date IS NULL OR as_of_date = DATE '2025-06-30')
)
SELECT as_of_date, 'DEBIT' AS entry_type, financial_element, 'R-GLRC' AS allocation_id,
       coalesce(gl_account, '') AS source_account_id, '' AS customer_id, '' AS product_code,
       coalesce(org_unit_id, '') AS source_org_unit_id, coalesce(l_target, '') AS target_org_unit_id,
       balance AS source_balance, round(balance * l_ratio, 6) AS allocated_balance,
       CAST(0 AS DECIMAL(18,6)) AS allocated_income, l_ratio AS ratio_applied, false AS is_orphan
FROM src JOIN lkp ON src.org_unit_id = lkp.l_key
UNION ALL
SELECT as_of_date, 'DEBIT', financial_element, 'R-GLRC', coalesce(gl_account, ''), '', '',
       coalesce(org_unit_id, ''), coalesce(org_unit_id, ''), balance, balance, 0, 1, true
FROM src WHERE NOT EXISTS (SELECT 1 FROM lkp WHERE lkp.l_key = src.org_unit_id)
