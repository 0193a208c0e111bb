-- Instrument rows of 2025-06-30 passing the OR of three equalities.
SELECT account_id, customer_id, product_code, org_unit_id, balance, transaction_number
FROM proc_inst_data
WHERE as_of_date = DATE '2025-06-30' AND (product_code = 'MORTGAGE' OR balance = 0 OR org_unit_id = 'ORG-M08')
