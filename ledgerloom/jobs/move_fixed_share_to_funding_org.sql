-- Fixed 25 % of every balance to ORG-M08, debit only, for 2025-06-30 (rule R-STATIC).
SELECT as_of_date, 'DEBIT' AS entry_type, CAST(NULL AS VARCHAR) AS financial_element,
       'R-STATIC' AS allocation_id, coalesce(account_id, '') AS source_account_id,
       coalesce(customer_id, '') AS customer_id, coalesce(product_code, '') AS product_code,
       coalesce(org_unit_id, '') AS source_org_unit_id, 'ORG-M08' AS target_org_unit_id,
       coalesce(transaction_number, '') AS transaction_number, balance AS source_balance,
       round(balance * 0.25, 6) AS allocated_balance,
       round(coalesce(interest_income, 0) * 0.25, 6) AS allocated_income,
       0.25 AS ratio_applied, false AS is_orphan
FROM proc_inst_data
WHERE as_of_date = DATE '2025-06-30' AND coalesce(balance, 0) <> 0
