-- Every instrument row of account A0000000000001.
SELECT as_of_date, upload_batch_id, transaction_number, customer_id, product_code, org_unit_id, balance, loaded_at
FROM proc_inst_data WHERE account_id = 'A0000000000001'
