-- Ratio rows with upload UBA-00-000000 approved by u_chk_mona.
SELECT allocation_id, customer_id, source_org_unit_id, target_org_unit_id, ratio, as_of_date,
       CASE WHEN upload_batch_id = 'UBA-00-000000' THEN 'APPROVED' ELSE status END AS status, maker_id,
       CASE WHEN upload_batch_id = 'UBA-00-000000' THEN 'u_chk_mona' ELSE checker_id END AS checker_id, upload_batch_id
FROM ref_static_allocation
