-- Processed, matched and skipped instruments of the 2025-06-30 pricing run of model 1.
SELECT DATE '2025-06-30' AS as_of_date, count(*) AS processed,
       count(*) FILTER (WHERE product_code IN (SELECT product_code FROM ftp_model_rule
                                               WHERE ftp_model_id = 1 AND is_active)) AS matched,
       count(*) - count(*) FILTER (WHERE product_code IN (SELECT product_code FROM ftp_model_rule
                                                          WHERE ftp_model_id = 1 AND is_active)) AS skipped
FROM proc_inst_data WHERE as_of_date = DATE '2025-06-30'
