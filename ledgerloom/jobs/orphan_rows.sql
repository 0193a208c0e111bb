-- Instrument rows of 2025-06-30 with money that no approved ratio covers.
SELECT account_id, customer_id, product_code, org_unit_id, transaction_number, balance, interest_income
FROM proc_inst_data s
WHERE as_of_date = DATE '2025-06-30'
  AND (coalesce(balance, 0) <> 0 OR coalesce(interest_income, 0) <> 0)
  AND NOT EXISTS (SELECT 1 FROM ref_static_allocation l
                  WHERE l.status = 'APPROVED' AND (l.as_of_date IS NULL OR l.as_of_date = DATE '2025-06-30')
                    AND l.customer_id = s.customer_id)
