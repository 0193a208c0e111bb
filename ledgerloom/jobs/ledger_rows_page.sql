-- Rows 101 to 150 of the ledger balances in the browsing order.
SELECT as_of_date, gl_account, org_unit_id, financial_element, upload_batch_id, loaded_at, balance
FROM proc_gl_data
ORDER BY as_of_date, CAST(gl_account AS BLOB), CAST(org_unit_id AS BLOB), CAST(financial_element AS BLOB) NULLS FIRST,
         CAST(upload_batch_id AS BLOB), loaded_at, balance
LIMIT 50 OFFSET 100
