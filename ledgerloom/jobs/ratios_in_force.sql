-- Approved ratio rows in force on 2025-06-30.
SELECT allocation_id, customer_id, source_org_unit_id, target_org_unit_id, ratio, as_of_date
FROM ref_static_allocation
WHERE status = 'APPROVED' AND (as_of_date IS NULL OR as_of_date = DATE '2025-06-30')
