-- Per month-end and source org: ledger balance against the org-reclass debits posted from it.
WITH src AS (
  SELECT * FROM proc_gl_data WHERE coalesce(balance, 0) <> 0
), lkp AS (
  SELECT org_unit_id AS l_key, CAST(ratio AS DECIMAL(20,6)) AS l_ratio, as_of_date AS l_date
  FROM ref_static_distribution WHERE driver_name = 'ORG_RECLASS' AND status = 'APPROVED'
), e AS (
  SELECT src.as_of_date, coalesce(src.org_unit_id, '') AS source_org_unit_id, round(balance * l_ratio, 6) AS amt
  FROM src JOIN lkp ON src.org_unit_id = lkp.l_key AND (lkp.l_date IS NULL OR lkp.l_date = src.as_of_date)
  UNION ALL
  SELECT as_of_date, coalesce(org_unit_id, ''), balance FROM src
  WHERE NOT EXISTS (SELECT 1 FROM lkp WHERE lkp.l_key = src.org_unit_id
                    AND (lkp.l_date IS NULL OR lkp.l_date = src.as_of_date))
), posted AS (
  SELECT as_of_date, source_org_unit_id, sum(amt) AS posted_total, count(*) AS entries FROM e GROUP BY 1, 2
), s AS (
  SELECT as_of_date, coalesce(org_unit_id, '') AS source_org_unit_id, sum(balance) AS source_total FROM src GROUP BY 1, 2
)
SELECT coalesce(s.as_of_date, p.as_of_date) AS as_of_date,
       coalesce(s.source_org_unit_id, p.source_org_unit_id) AS source_org_unit_id,
       coalesce(source_total, 0) AS source_total, coalesce(posted_total, 0) AS posted_total,
       coalesce(posted_total, 0) - coalesce(source_total, 0) AS difference, coalesce(entries, 0) AS entries
FROM s FULL JOIN posted p ON s.as_of_date = p.as_of_date AND s.source_org_unit_id = p.source_org_unit_id
