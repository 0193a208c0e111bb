-- Balance-shred ledger of 2025-06-30 rolled up the org hierarchy.
WITH RECURSIVE src AS (
  SELECT * FROM proc_inst_data
  WHERE as_of_date = DATE '2025-06-30' AND (coalesce(balance, 0) <> 0 OR coalesce(interest_income, 0) <> 0)
), lkp AS (
  SELECT customer_id AS l_cust, target_org_unit_id AS l_target, CAST(ratio AS DECIMAL(20,6)) AS l_ratio
  FROM ref_static_allocation WHERE status = 'APPROVED' AND (as_of_date IS NULL OR as_of_date = DATE '2025-06-30')
), e AS (
  SELECT coalesce(l_target, '') AS org, round(balance * l_ratio, 6) AS amt FROM src JOIN lkp ON src.customer_id = lkp.l_cust
  UNION ALL
  SELECT coalesce(org_unit_id, ''), -round(balance * l_ratio, 6) FROM src JOIN lkp ON src.customer_id = lkp.l_cust
  UNION ALL
  SELECT coalesce(org_unit_id, ''), balance FROM src WHERE NOT EXISTS (SELECT 1 FROM lkp WHERE lkp.l_cust = src.customer_id)
), o AS (
  SELECT org_unit_id, CASE WHEN parent_id IN (SELECT org_unit_id FROM dim_org_unit) THEN parent_id END AS parent_id
  FROM dim_org_unit
), anc(org_unit_id, ancestor_id, distance) AS (
  SELECT org_unit_id, parent_id, 1 FROM o WHERE parent_id IS NOT NULL
  UNION ALL
  SELECT a.org_unit_id, o.parent_id, a.distance + 1 FROM anc a JOIN o ON a.ancestor_id = o.org_unit_id
  WHERE o.parent_id IS NOT NULL AND a.distance < 1000
), own AS (
  SELECT o.org_unit_id, coalesce(sum(e.amt), 0) AS own_balance FROM o LEFT JOIN e ON e.org = o.org_unit_id
  GROUP BY o.org_unit_id
), below AS (
  SELECT a.ancestor_id AS org_unit_id, sum(own.own_balance) AS b, count(*) AS n
  FROM anc a JOIN own ON own.org_unit_id = a.org_unit_id GROUP BY a.ancestor_id
), depth AS (
  SELECT o.org_unit_id, coalesce(max(a.distance), 0) AS depth FROM o LEFT JOIN anc a USING (org_unit_id) GROUP BY o.org_unit_id
)
SELECT own.org_unit_id, own.own_balance, own.own_balance + coalesce(below.b, 0) AS subtree_balance,
       coalesce(below.n, 0) AS descendants, CAST(depth.depth AS INTEGER) AS depth
FROM own LEFT JOIN below USING (org_unit_id) LEFT JOIN depth USING (org_unit_id)
