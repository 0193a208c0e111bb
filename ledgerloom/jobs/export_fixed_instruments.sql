-- Lines of the fixed-width export of the instruments of 2025-06-30.
SELECT rpad('ACCOUNT_ID', 20, ' ') || rpad('CUSTOMER_ID', 15, ' ') || rpad('PRODUCT_CODE', 10, ' ')
       || rpad('ORG_UNIT_ID', 15, ' ') || rpad('AS_OF_DATE', 10, ' ') || rpad('BALANCE', 20, ' ')
       || rpad('INTEREST_INC', 20, ' ') AS line
UNION ALL
SELECT rpad(coalesce(account_id, ''), 20, ' ') || rpad(coalesce(customer_id, ''), 15, ' ')
       || rpad(coalesce(product_code, ''), 10, ' ') || rpad(coalesce(org_unit_id, ''), 15, ' ')
       || rpad(coalesce(strftime(as_of_date, '%Y-%m-%d'), ''), 10, ' ')
       || rpad(coalesce(CAST(CAST(round_even(balance * 100, 0) AS DECIMAL(38,0)) AS VARCHAR), ''), 20, ' ')
       || rpad(coalesce(CAST(CAST(round_even(interest_income * 100, 0) AS DECIMAL(38,0)) AS VARCHAR), ''), 20, ' ')
FROM proc_inst_data WHERE as_of_date = DATE '2025-06-30'
