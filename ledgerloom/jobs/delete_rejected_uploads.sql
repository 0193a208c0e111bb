-- Instrument rows left after removing rejected and draft uploads.
SELECT upload_batch_id, as_of_date, account_id, customer_id, balance
FROM proc_inst_data
WHERE upload_batch_id IS NULL
   OR upload_batch_id NOT IN (SELECT upload_batch_id FROM upload_batch WHERE status IN ('REJECTED', 'DRAFT'))
