-- Lines of the comma-separated export of the instruments of 2025-06-30.
WITH v AS (
  SELECT coalesce(account_id, '') AS a, coalesce(customer_id, '') AS c, coalesce(product_code, '') AS p,
         coalesce(org_unit_id, '') AS o, coalesce(strftime(as_of_date, '%Y-%m-%d'), '') AS d,
         coalesce(CAST(CAST(round_even(balance, 2) AS DECIMAL(38,2)) AS VARCHAR), '') AS b,
         coalesce(CAST(CAST(round_even(interest_income, 2) AS DECIMAL(38,2)) AS VARCHAR), '') AS i
  FROM proc_inst_data WHERE as_of_date = DATE '2025-06-30'
)
SELECT 'account_id,customer_id,product_code,org_unit_id,as_of_date,balance,interest_income' AS line
UNION ALL
SELECT concat_ws(',',
  CASE WHEN contains(a, ',') OR contains(a, '"') THEN '"' || replace(a, '"', '""') || '"' ELSE a END,
  CASE WHEN contains(c, ',') OR contains(c, '"') THEN '"' || replace(c, '"', '""') || '"' ELSE c END,
  CASE WHEN contains(p, ',') OR contains(p, '"') THEN '"' || replace(p, '"', '""') || '"' ELSE p END,
  CASE WHEN contains(o, ',') OR contains(o, '"') THEN '"' || replace(o, '"', '""') || '"' ELSE o END,
  d, b, i)
FROM v
