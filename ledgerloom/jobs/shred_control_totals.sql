-- Control totals of the balance shred for 2025-06-30 (rule R-SHRED-BAL).
WITH src AS (
  SELECT * FROM proc_inst_data
  WHERE as_of_date = DATE '2025-06-30'
    AND (coalesce(balance, 0) <> 0 OR coalesce(interest_income, 0) <> 0)
), lkp AS (
  SELECT customer_id AS l_cust, CAST(ratio AS DECIMAL(20,6)) AS l_ratio FROM ref_static_allocation
  WHERE status = 'APPROVED' AND (as_of_date IS NULL OR as_of_date = DATE '2025-06-30')
), m AS (SELECT * FROM src JOIN lkp ON src.customer_id = lkp.l_cust),
o AS (SELECT * FROM src WHERE NOT EXISTS (SELECT 1 FROM lkp WHERE lkp.l_cust = src.customer_id))
SELECT 'R-SHRED-BAL' AS rule_id, DATE '2025-06-30' AS as_of_date, 'COMPLETED' AS status,
       (SELECT count(*) FROM src) AS source_row_count,
       (SELECT 2 * count(*) FROM m) + (SELECT count(*) FROM o) AS output_row_count,
       (SELECT count(*) FROM o) AS orphan_count,
       (SELECT sum(balance) FROM src) AS source_total,
       coalesce((SELECT sum(round(balance * l_ratio, 6)) FROM m), 0) + coalesce((SELECT sum(balance) FROM o), 0) AS output_total,
       (SELECT sum(balance) FROM src)
         - (coalesce((SELECT sum(round(balance * l_ratio, 6)) FROM m), 0) + coalesce((SELECT sum(balance) FROM o), 0)) AS variance
