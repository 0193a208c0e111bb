-- Source panel: instrument rows of account A0000000000001 on 2025-06-30 with money.
SELECT account_id, customer_id, product_code, org_unit_id, transaction_number, balance, interest_income
FROM proc_inst_data
WHERE as_of_date = DATE '2025-06-30' AND account_id = 'A0000000000001'
  AND (coalesce(balance, 0) <> 0 OR coalesce(interest_income, 0) <> 0)
