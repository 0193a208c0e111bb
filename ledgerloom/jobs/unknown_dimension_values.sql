-- Instrument values unknown to their dimension tables, with the ten smallest.
WITH bad AS (
  SELECT 'customer_id' AS column_name, customer_id AS v, count(*) AS n FROM proc_inst_data
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer) GROUP BY customer_id
  UNION ALL
  SELECT 'product_code', product_code, count(*) FROM proc_inst_data
  WHERE product_code IS NOT NULL AND product_code NOT IN (SELECT product_code FROM dim_product) GROUP BY product_code
  UNION ALL
  SELECT 'org_unit_id', org_unit_id, count(*) FROM proc_inst_data
  WHERE org_unit_id IS NOT NULL AND org_unit_id NOT IN (SELECT org_unit_id FROM dim_org_unit) GROUP BY org_unit_id
), checks AS (
  SELECT * FROM (VALUES ('customer_id'), ('product_code'), ('org_unit_id')) c(column_name)
)
SELECT c.column_name, count(b.v) AS bad_values, coalesce(sum(b.n), 0) AS bad_rows,
       coalesce(list_sort(list(b.v) FILTER (WHERE b.v IS NOT NULL))[1:10], []) AS first_values
FROM checks c LEFT JOIN bad b USING (column_name)
GROUP BY c.column_name
