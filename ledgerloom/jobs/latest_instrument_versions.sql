SELECT DISTINCT * FROM (
  SELECT * FROM proc_inst_data
  QUALIFY transaction_number IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY as_of_date, account_id, transaction_number))
