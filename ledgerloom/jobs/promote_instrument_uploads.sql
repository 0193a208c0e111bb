-- Instrument rows of approved instrument uploads.
SELECT upload_batch_id, as_of_date, transaction_number, account_id, customer_id, product_code, org_unit_id,
       balance, interest_income
FROM proc_inst_data
WHERE upload_batch_id IN (SELECT upload_batch_id FROM upload_batch WHERE data_type = 'INSTRUMENT' AND status = 'APPROVED')
