-- Instrument rows of 2025-06-30 whose customer contains corp or transaction has the prefix.
SELECT account_id, customer_id, product_code, org_unit_id, balance, transaction_number
FROM proc_inst_data
WHERE as_of_date = DATE '2025-06-30' AND (contains(lower(customer_id), 'corp') OR starts_with(transaction_number, 'TX0000000001'))
