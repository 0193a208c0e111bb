-- Own and subtree balances of every org on 2025-06-30.
WITH RECURSIVE o AS (
  SELECT org_unit_id, CASE WHEN parent_id IN (SELECT org_unit_id FROM dim_org_unit) THEN parent_id END AS parent_id
  FROM dim_org_unit
), anc(org_unit_id, ancestor_id, distance) AS (
  SELECT org_unit_id, parent_id, 1 FROM o WHERE parent_id IS NOT NULL
  UNION ALL
  SELECT a.org_unit_id, o.parent_id, a.distance + 1 FROM anc a JOIN o ON a.ancestor_id = o.org_unit_id
  WHERE o.parent_id IS NOT NULL AND a.distance < 1000
), own AS (
  SELECT o.org_unit_id, coalesce(sum(p.balance), 0) AS own_balance
  FROM o LEFT JOIN proc_inst_data p ON p.org_unit_id = o.org_unit_id AND p.as_of_date = DATE '2025-06-30'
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
