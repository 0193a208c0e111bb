WITH source AS (
  SELECT as_of_date, customer_id, org_unit_id, balance::DECIMAL(26,6) AS balance, coalesce(interest_income, 0)::DECIMAL(26,6) AS income, row_number() OVER () AS row_no
  FROM proc_inst_data),
shredded AS (SELECT * FROM source WHERE balance <> 0 OR income <> 0),
shares AS (
  SELECT s.*, r.target_org_unit_id, r.ratio
  FROM shredded s LEFT JOIN ref_static_allocation r
    ON r.customer_id = s.customer_id AND r.status = 'APPROVED' AND (r.as_of_date IS NULL OR r.as_of_date = s.as_of_date)),
postings AS (
  SELECT 'R-SHRED-BAL' AS rule_id, as_of_date, coalesce(target_org_unit_id, org_unit_id) AS org_unit_id,
         round(balance * coalesce(ratio, 1)::DECIMAL(10,6), 6) AS balance, round(income * coalesce(ratio, 1)::DECIMAL(10,6), 6) AS income FROM shares
  UNION ALL
  SELECT 'R-SHRED-BAL', as_of_date, org_unit_id, -round(balance * ratio, 6), -round(income * ratio, 6) FROM shares WHERE ratio IS NOT NULL
  UNION ALL
  SELECT 'R-STATIC', as_of_date, 'ORG-M08', round(balance * 0.25, 6), round(income * 0.25, 6) FROM source WHERE balance <> 0)
SELECT rule_id, as_of_date, org_unit_id, sum(balance) AS total_balance, sum(income) AS total_income, count(*) AS entries
FROM postings GROUP BY ALL
