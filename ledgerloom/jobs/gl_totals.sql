-- Ledger totals per month, org and financial element.
SELECT as_of_date, org_unit_id, financial_element, sum(debit) AS debit_total, sum(credit) AS credit_total,
       sum(balance) AS balance_total, count(*) AS rows
FROM proc_gl_data GROUP BY as_of_date, org_unit_id, financial_element
