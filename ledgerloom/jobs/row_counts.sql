-- Row count of every managed table.
SELECT 'dim_org_unit' AS table_name, count(*) AS row_count FROM dim_org_unit
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'proc_inst_data', count(*) FROM proc_inst_data
UNION ALL SELECT 'proc_gl_data', count(*) FROM proc_gl_data
UNION ALL SELECT 'ref_static_allocation', count(*) FROM ref_static_allocation
UNION ALL SELECT 'ref_static_distribution', count(*) FROM ref_static_distribution
UNION ALL SELECT 'ref_interest_rate', count(*) FROM ref_interest_rate
UNION ALL SELECT 'ftp_model_rule', count(*) FROM ftp_model_rule
UNION ALL SELECT 'upload_batch', count(*) FROM upload_batch
UNION ALL SELECT 'batch_execution_step', count(*) FROM batch_execution_step
UNION ALL SELECT 'inbox_lines', count(*) FROM inbox_lines
