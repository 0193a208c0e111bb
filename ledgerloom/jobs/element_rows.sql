-- One row per instrument row of 2025-06-30 and financial element.
SELECT account_id, customer_id, product_code, org_unit_id, transaction_number, e.label AS financial_element,
       CAST(coalesce(CASE e.label WHEN 'BAL' THEN balance WHEN 'II' THEN interest_income
            WHEN 'COF' THEN cost_of_fund WHEN 'LP' THEN lp_amount WHEN 'CLP' THEN clp_amount
            ELSE buffer_amount END, 0) AS DECIMAL(18,6)) AS amount
FROM proc_inst_data, (VALUES ('BAL'), ('II'), ('COF'), ('LP'), ('CLP'), ('BUF')) e(label)
WHERE as_of_date = DATE '2025-06-30'
