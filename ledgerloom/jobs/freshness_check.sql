-- Tables without rows for the processing date 2026-01-31.
WITH c AS (
  SELECT 'proc_inst_data' AS table_name, count(*) FILTER (WHERE as_of_date = DATE '2026-01-31') AS rows_on_date FROM proc_inst_data
  UNION ALL
  SELECT 'proc_gl_data', count(*) FILTER (WHERE as_of_date = DATE '2026-01-31') FROM proc_gl_data
  UNION ALL
  SELECT 'ref_static_allocation', count(*) FILTER (WHERE as_of_date = DATE '2026-01-31' OR as_of_date IS NULL)
  FROM ref_static_allocation
)
SELECT table_name, rows_on_date, rows_on_date = 0 AS alert, CASE WHEN rows_on_date = 0 THEN 'danger' END AS severity FROM c
