WITH held AS (SELECT as_of_date, org_unit_id, account_id, sum(balance) AS balance FROM proc_inst_data GROUP BY ALL),
dates AS (SELECT as_of_date, lag(as_of_date) OVER (ORDER BY as_of_date) AS previous FROM (SELECT DISTINCT as_of_date FROM proc_inst_data)),
now AS (SELECT d.as_of_date, org_unit_id, account_id, balance FROM dates d JOIN held USING (as_of_date)),
earlier AS (SELECT d.as_of_date, org_unit_id, account_id, balance FROM dates d JOIN held h ON h.as_of_date = d.previous),
pairs AS (SELECT as_of_date, org_unit_id, n.balance AS now, e.balance AS earlier FROM now n FULL JOIN earlier e USING (as_of_date, org_unit_id, account_id))
SELECT as_of_date, org_unit_id, coalesce(sum(earlier), 0) AS opening_balance, coalesce(sum(now) FILTER (earlier IS NULL), 0) AS new_balance,
       coalesce(-sum(earlier) FILTER (now IS NULL), 0) AS closed_balance, coalesce(sum(now - earlier), 0) AS changed_balance,
       coalesce(sum(now), 0) AS closing_balance
FROM pairs GROUP BY 1, 2
