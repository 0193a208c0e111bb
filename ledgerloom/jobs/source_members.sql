-- Instrument rows of 2025-06-30 in the chosen products and branch orgs.
SELECT account_id, customer_id, product_code, org_unit_id, balance
FROM proc_inst_data
WHERE as_of_date = DATE '2025-06-30'
  AND product_code IN ('MORTGAGE', 'LOAN_FIXED')
  AND org_unit_id IN ('ORG-B001', 'ORG-B002', 'ORG-B003', 'ORG-B004', 'ORG-B005', 'ORG-B006')
