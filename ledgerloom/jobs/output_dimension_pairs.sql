-- Debit and credit output dimensions of every matched pair of 2025-06-30.
SELECT coalesce(s.account_id, '') AS debit_account, coalesce(l.target_org_unit_id, '') AS debit_org,
       'MGMT' AS debit_product, coalesce(s.customer_id, '') AS debit_customer,
       'GL_OFFSET_9000' AS credit_account, coalesce(s.org_unit_id, '') AS credit_org,
       coalesce(s.product_code, '') AS credit_product, coalesce(s.customer_id, '') AS credit_customer
FROM proc_inst_data s JOIN ref_static_allocation l ON s.customer_id = l.customer_id
WHERE s.as_of_date = DATE '2025-06-30' AND l.status = 'APPROVED'
  AND (l.as_of_date IS NULL OR l.as_of_date = DATE '2025-06-30')
