WITH day AS (
  SELECT coalesce(max(try_cast(value AS DATE)) FILTER (regexp_full_match(value, '\d{4}-\d{2}-\d{2}')), DATE '2025-09-30') AS as_of
  FROM operation_variable WHERE key = 'processing_date' AND is_active),
inst AS (SELECT *, row_number() OVER () AS row_no FROM proc_inst_data, day WHERE as_of_date = as_of),
gl AS (SELECT *, row_number() OVER () AS row_no FROM proc_gl_data, day WHERE as_of_date = as_of AND balance <> 0),
shares AS (
  SELECT 2 AS step_order, i.row_no, i.balance::DECIMAL(26,6) AS balance, r.ratio, CASE WHEN r.ratio IS NULL THEN 1 ELSE 2 END AS entries
  FROM inst i LEFT JOIN ref_static_allocation r
    ON r.customer_id = i.customer_id AND r.status = 'APPROVED' AND (r.as_of_date IS NULL OR r.as_of_date = i.as_of)
  WHERE coalesce(i.balance, 0) <> 0 OR coalesce(i.interest_income, 0) <> 0
  UNION ALL
  SELECT 3, g.row_no, g.balance::DECIMAL(26,6), r.ratio, 1
  FROM gl g LEFT JOIN ref_static_distribution r
    ON r.org_unit_id = g.org_unit_id AND r.driver_name = 'ORG_RECLASS' AND r.status = 'APPROVED' AND (r.as_of_date IS NULL OR r.as_of_date = g.as_of)),
sums AS (
  SELECT step_order, count(DISTINCT row_no) AS rows_read, sum(entries) AS rows_written,
         sum(CASE WHEN ratio IS NULL THEN balance ELSE round(balance * ratio, 6) END) AS debit_total FROM shares GROUP BY 1),
read AS (SELECT coalesce(max(rows_read) FILTER (step_order = 2), 0) AS shredded, coalesce(max(rows_read) FILTER (step_order = 3), 0) AS reclassed FROM sums)
SELECT 1 AS step_order, 'FTP' AS task_type, as_of AS as_of_date, 'COMPLETED' AS status, (SELECT count(*) FROM inst) AS rows_read,
       (SELECT count(*) FROM inst) AS rows_written, NULL AS debit_total FROM day
UNION ALL
SELECT step, 'ALLOCATION', as_of,
       CASE WHEN step = 3 AND shredded = 0 THEN 'SKIPPED' WHEN CASE step WHEN 2 THEN shredded ELSE reclassed END = 0 THEN 'FAILED' ELSE 'COMPLETED' END,
       CASE WHEN step = 2 OR shredded > 0 THEN coalesce(rows_read, 0) END, CASE WHEN step = 2 OR shredded > 0 THEN coalesce(rows_written, 0) END,
       CASE WHEN step = 2 OR shredded > 0 THEN coalesce(debit_total, 0) END
FROM day, read, (VALUES (2), (3)) s(step) LEFT JOIN sums ON step_order = step
