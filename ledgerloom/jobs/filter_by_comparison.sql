-- Instrument rows of 2025-06-30 passing the comparison filter.
SELECT account_id, customer_id, product_code, org_unit_id, balance, transaction_number
FROM proc_inst_data
WHERE as_of_date = DATE '2025-06-30' AND balance BETWEEN 1000 AND 50000 AND interest_income >= 10 AND product_code IS DISTINCT FROM 'DEPOSIT'
