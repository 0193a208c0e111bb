-- Each source row looks at the ratio rows of its customer by itself; the causes are tried in order.
WITH s AS (
  SELECT as_of_date, customer_id, balance FROM proc_inst_data WHERE coalesce(balance, 0) <> 0 OR coalesce(interest_income, 0) <> 0
), pairs AS (SELECT DISTINCT as_of_date, customer_id FROM s
), looked AS (
  SELECT p.*,
    EXISTS (SELECT 1 FROM ref_static_allocation r WHERE r.customer_id = p.customer_id AND (r.as_of_date IS NULL OR r.as_of_date = p.as_of_date) AND status = 'APPROVED') AS approved,
    EXISTS (SELECT 1 FROM ref_static_allocation r WHERE r.customer_id = p.customer_id AND (r.as_of_date IS NULL OR r.as_of_date = p.as_of_date) AND status = 'PENDING') AS pending,
    EXISTS (SELECT 1 FROM ref_static_allocation r WHERE r.customer_id = p.customer_id AND (r.as_of_date IS NULL OR r.as_of_date = p.as_of_date)) AS fits,
    EXISTS (SELECT 1 FROM ref_static_allocation r WHERE r.customer_id = p.customer_id) AS other,
    EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = p.customer_id) AS known
  FROM pairs p
)
SELECT as_of_date, customer_id, count(*) AS orphan_rows, sum(balance) AS orphan_balance,
       CASE WHEN any_value(pending) THEN 'PENDING' WHEN any_value(fits) THEN 'NOT_APPROVED' WHEN any_value(other) THEN 'OTHER_DATE'
            WHEN NOT any_value(known) THEN 'UNKNOWN_CUSTOMER' ELSE 'NO_RATIO' END AS cause
FROM s JOIN looked USING (as_of_date, customer_id) WHERE NOT approved GROUP BY 1, 2
