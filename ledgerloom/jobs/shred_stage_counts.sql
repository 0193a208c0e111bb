WITH source AS (SELECT *, row_number() OVER () AS row_no FROM proc_inst_data),
pairs AS (
  SELECT s.as_of_date, s.row_no, count(r.customer_id) AS matches
  FROM source s LEFT JOIN ref_static_allocation r
    ON r.customer_id = s.customer_id AND r.status = 'APPROVED' AND (r.as_of_date IS NULL OR r.as_of_date = s.as_of_date)
  WHERE coalesce(s.balance, 0) <> 0 OR coalesce(s.interest_income, 0) <> 0
  GROUP BY ALL),
runs AS (
  SELECT d.as_of_date, d.rows, coalesce(p.extracted, 0) AS extracted, p.matched, p.orphans
  FROM (SELECT as_of_date, count(*) AS rows FROM source GROUP BY 1) d
  LEFT JOIN (SELECT as_of_date, count(*) AS extracted, sum(matches) AS matched, count_if(matches = 0) AS orphans FROM pairs GROUP BY 1) p
    USING (as_of_date))
SELECT as_of_date, 5 AS phase, 'SOURCE_COUNT' AS event_label, rows AS row_count FROM runs
UNION ALL SELECT as_of_date, 5, 'SOURCE_EXTRACT', extracted FROM runs
UNION ALL SELECT as_of_date, 8, 'DEBIT_INSERT', matched FROM runs WHERE extracted > 0
UNION ALL SELECT as_of_date, 8, 'CREDIT_INSERT', matched FROM runs WHERE extracted > 0
UNION ALL SELECT as_of_date, 8, 'ORPHAN_INSERT', orphans FROM runs WHERE extracted > 0
