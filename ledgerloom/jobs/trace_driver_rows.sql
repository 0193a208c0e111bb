-- Driver panel: approved ratio rows in force on 2025-06-30 whose customer the source holds.
SELECT allocation_id, customer_id, source_org_unit_id, target_org_unit_id, ratio, as_of_date
FROM ref_static_allocation l
WHERE status = 'APPROVED' AND (as_of_date IS NULL OR as_of_date = DATE '2025-06-30')
  AND customer_id IN (SELECT customer_id FROM proc_inst_data
                      WHERE as_of_date = DATE '2025-06-30'
                        AND (coalesce(balance, 0) <> 0 OR coalesce(interest_income, 0) <> 0))
