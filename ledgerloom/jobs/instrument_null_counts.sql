-- Null count per required instrument column over the whole table.
SELECT c.column_name,
       CASE c.column_name
         WHEN 'as_of_date' THEN count(*) FILTER (WHERE as_of_date IS NULL)
         WHEN 'account_id' THEN count(*) FILTER (WHERE account_id IS NULL)
         WHEN 'customer_id' THEN count(*) FILTER (WHERE customer_id IS NULL)
         WHEN 'product_code' THEN count(*) FILTER (WHERE product_code IS NULL)
         WHEN 'org_unit_id' THEN count(*) FILTER (WHERE org_unit_id IS NULL)
         WHEN 'balance' THEN count(*) FILTER (WHERE balance IS NULL)
         WHEN 'interest_income' THEN count(*) FILTER (WHERE interest_income IS NULL)
         ELSE count(*) FILTER (WHERE transaction_number IS NULL) END AS null_count,
       count(*) AS row_count
FROM proc_inst_data,
     (VALUES ('as_of_date'), ('account_id'), ('customer_id'), ('product_code'), ('org_unit_id'),
             ('balance'), ('interest_income'), ('transaction_number')) c(column_name)
GROUP BY c.column_name
