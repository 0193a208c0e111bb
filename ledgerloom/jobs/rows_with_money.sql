-- Instrument rows of 2025-06-30 with balance, income or cost of fund not zero.
SELECT account_id, customer_id, org_unit_id, balance, interest_income, cost_of_fund
FROM proc_inst_data
WHERE as_of_date = DATE '2025-06-30'
  AND (coalesce(balance, 0) <> 0 OR coalesce(interest_income, 0) <> 0 OR coalesce(cost_of_fund, 0) <> 0)
