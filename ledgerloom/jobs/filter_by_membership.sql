-- Instrument rows of 2025-06-30 passing the in and not-in filter.
SELECT account_id, customer_id, product_code, org_unit_id, balance, transaction_number
FROM proc_inst_data
WHERE as_of_date = DATE '2025-06-30' AND product_code IN ('MORTGAGE', 'LOAN_FIXED', 'CREDIT_CARD') AND (org_unit_id IS NULL OR org_unit_id NOT IN ('ORG-B001', 'ORG-B002'))
