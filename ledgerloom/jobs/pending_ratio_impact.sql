WITH source AS (SELECT *, row_number() OVER () AS row_no FROM proc_inst_data WHERE balance <> 0),
amounts AS (
  SELECT v.version, s.as_of_date, CASE WHEN r.customer_id IS NULL THEN s.org_unit_id ELSE r.target_org_unit_id END AS org_unit_id,
         CASE WHEN r.customer_id IS NULL THEN s.balance ELSE round(s.balance::DECIMAL(26,6) * r.ratio, 6) END AS amount
  FROM source s CROSS JOIN (VALUES ('before'), ('after')) v(version)
  LEFT JOIN ref_static_allocation r
    ON r.customer_id = s.customer_id AND (r.as_of_date IS NULL OR r.as_of_date = s.as_of_date)
   AND (r.status = 'APPROVED' OR r.status = 'PENDING' AND v.version = 'after'))
SELECT as_of_date, org_unit_id, coalesce(sum(amount) FILTER (version = 'before'), 0) AS before_balance,
       coalesce(sum(amount) FILTER (version = 'after'), 0) AS after_balance, after_balance - before_balance AS change
FROM amounts GROUP BY 1, 2
