-- Accepted lines of the fixed-width instrument files, typed.
WITH l AS (
  SELECT file_name, line_number, coalesce(line, '') AS line FROM inbox_lines
  WHERE upper(file_name) LIKE '%INST_FIXED%' AND line_number > 1
    AND regexp_replace(coalesce(line, ''), '^\s+|\s+$', '', 'g') <> ''
), f AS (
  SELECT file_name, line_number,
    regexp_replace(CASE WHEN length(line) >= 20 THEN substr(line, 1, 20) ELSE '' END, '^\s+|\s+$', '', 'g') AS account_id,
    regexp_replace(CASE WHEN length(line) >= 35 THEN substr(line, 21, 15) ELSE '' END, '^\s+|\s+$', '', 'g') AS customer_id,
    regexp_replace(CASE WHEN length(line) >= 45 THEN substr(line, 36, 10) ELSE '' END, '^\s+|\s+$', '', 'g') AS product_code,
    regexp_replace(CASE WHEN length(line) >= 60 THEN substr(line, 46, 15) ELSE '' END, '^\s+|\s+$', '', 'g') AS org_unit_id,
    regexp_replace(CASE WHEN length(line) >= 70 THEN substr(line, 61, 10) ELSE '' END, '^\s+|\s+$', '', 'g') AS d_raw,
    regexp_replace(CASE WHEN length(line) >= 90 THEN substr(line, 71, 20) ELSE '' END, '^\s+|\s+$', '', 'g') AS b_raw,
    regexp_replace(CASE WHEN length(line) >= 110 THEN substr(line, 91, 20) ELSE '' END, '^\s+|\s+$', '', 'g') AS i_raw
  FROM l
), t AS (
  SELECT *,
    CASE WHEN regexp_full_match(d_raw, '\d{4}-\d{1,2}-\d{1,2}') THEN CAST(try_strptime(d_raw, '%Y-%m-%d') AS DATE) END AS as_of_date,
    CASE WHEN b_raw = '' THEN 0 WHEN regexp_full_match(b_raw, '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(b_raw AS DECIMAL(38,6)) / 100 END AS balance,
    CASE WHEN i_raw = '' THEN 0 WHEN regexp_full_match(i_raw, '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(i_raw AS DECIMAL(38,6)) / 100 END AS interest_income
  FROM f
)
SELECT file_name, line_number, account_id, customer_id, product_code, org_unit_id, as_of_date, balance, interest_income
FROM t WHERE as_of_date IS NOT NULL AND balance IS NOT NULL AND interest_income IS NOT NULL
