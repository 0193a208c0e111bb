-- Every amount of an instrument row is an entry of its element; totals of both sides meet per date, org and element.
WITH entries AS (
  SELECT as_of_date, org_unit_id, unnest(['BAL', 'II', 'COF', 'LP', 'CLP', 'BUF']) AS financial_element,
         unnest([balance, interest_income, cost_of_fund, lp_amount, clp_amount, buffer_amount]) AS amount
  FROM proc_inst_data
), i AS (SELECT as_of_date, org_unit_id, financial_element, sum(amount) AS total FROM entries WHERE amount IS NOT NULL GROUP BY ALL
), g AS (
  SELECT as_of_date, org_unit_id, financial_element, sum(balance) AS total FROM proc_gl_data
  WHERE financial_element IN ('BAL', 'II', 'COF', 'LP', 'CLP', 'BUF') GROUP BY ALL
)
SELECT as_of_date, org_unit_id, financial_element, i.total AS instrument_total, g.total AS ledger_total,
       coalesce(i.total, 0) - coalesce(g.total, 0) AS difference,
       CASE WHEN g.total IS NULL THEN 'ONLY_INSTRUMENTS' WHEN i.total IS NULL THEN 'ONLY_LEDGER'
            WHEN i.total = g.total THEN 'MATCHED' ELSE 'DIFFERENT' END AS status
FROM i FULL JOIN g USING (as_of_date, org_unit_id, financial_element)
