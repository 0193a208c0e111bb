-- Account ids on more than one instrument row of 2025-06-30.
SELECT account_id, count(*) AS row_count, count(DISTINCT transaction_number) AS distinct_transactions
FROM proc_inst_data
WHERE as_of_date = DATE '2025-06-30' AND account_id IS NOT NULL
GROUP BY account_id HAVING count(*) > 1
