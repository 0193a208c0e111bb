-- Shares of both sources as one list of amounts per date and org.
WITH i AS (
  SELECT row_number() OVER () AS n, as_of_date, customer_id, org_unit_id, coalesce(interest_income, 0) AS income,
         coalesce(cost_of_fund, 0) + coalesce(lp_amount, 0) + coalesce(clp_amount, 0) + coalesce(buffer_amount, 0) AS charge
  FROM proc_inst_data
), g AS (
  SELECT row_number() OVER () AS n, as_of_date, org_unit_id, coalesce(balance, 0) AS cost FROM proc_gl_data WHERE financial_element IN ('IE', 'FEE', 'OPEX')
), a AS (SELECT * FROM ref_static_allocation WHERE status = 'APPROVED'
), d AS (SELECT * FROM ref_static_distribution WHERE status = 'APPROVED' AND driver_name = 'ORG_RECLASS'
), shares AS (
  SELECT i.as_of_date, a.target_org_unit_id AS org, round(income::DECIMAL(28,6) * ratio, 6) AS income, round(charge::DECIMAL(28,6) * ratio, 6) AS charge, 0 AS cost
  FROM i JOIN a ON a.customer_id = i.customer_id AND (a.as_of_date IS NULL OR a.as_of_date = i.as_of_date)
  UNION ALL
  SELECT as_of_date, org_unit_id, income, charge, 0 FROM i
  WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.customer_id = i.customer_id AND (a.as_of_date IS NULL OR a.as_of_date = i.as_of_date))
  UNION ALL
  SELECT g.as_of_date, d.target_dim, 0, 0, round(cost::DECIMAL(28,6) * ratio, 6)
  FROM g JOIN d ON d.org_unit_id = g.org_unit_id AND (d.as_of_date IS NULL OR d.as_of_date = g.as_of_date)
  UNION ALL
  SELECT as_of_date, org_unit_id, 0, 0, cost FROM g
  WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.org_unit_id = g.org_unit_id AND (d.as_of_date IS NULL OR d.as_of_date = g.as_of_date))
)
SELECT as_of_date, org AS org_unit_id, sum(income) AS interest_income, sum(charge) AS funding_charge, sum(cost) AS ledger_cost,
       sum(income) - sum(charge) - sum(cost) AS profit
FROM shares GROUP BY 1, 2
