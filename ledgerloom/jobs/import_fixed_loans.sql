-- Every line of the fixed-width loan files, typed; a line with bad fields has only their names.
WITH l AS (
  SELECT file_name, line_number, coalesce(line, '') AS line FROM inbox_fixed_lines
  WHERE upper(file_name) LIKE '%LOAN\_FIXED%' ESCAPE '\' AND line_number > 1
    AND regexp_replace(coalesce(line, ''), '^\s+|\s+$', '', 'g') <> ''
), f AS (
  SELECT file_name, line_number,
    regexp_replace(CASE WHEN length(line) >= 15 THEN substr(line, 1, 15) ELSE '' END, '^\s+|\s+$', '', 'g') AS account_id,
    regexp_replace(CASE WHEN length(line) >= 30 THEN substr(line, 16, 15) ELSE '' END, '^\s+|\s+$', '', 'g') AS customer_id,
    regexp_replace(CASE WHEN length(line) >= 40 THEN substr(line, 31, 10) ELSE '' END, '^\s+|\s+$', '', 'g') AS product_code,
    regexp_replace(CASE WHEN length(line) >= 50 THEN substr(line, 41, 10) ELSE '' END, '^\s+|\s+$', '', 'g') AS branch,
    regexp_replace(CASE WHEN length(line) >= 58 THEN substr(line, 51, 8) ELSE '' END, '^\s+|\s+$', '', 'g') AS d_raw,
    regexp_replace(CASE WHEN length(line) >= 76 THEN substr(line, 59, 18) ELSE '' END, '^\s+|\s+$', '', 'g') AS b_raw,
    regexp_replace(CASE WHEN length(line) >= 91 THEN substr(line, 77, 15) ELSE '' END, '^\s+|\s+$', '', 'g') AS i_raw
  FROM l
), t AS (
  SELECT *,
    CASE WHEN regexp_full_match(d_raw, '\d{8}') THEN CAST(try_strptime(d_raw, '%Y%m%d') AS DATE) END AS day,
    CASE WHEN b_raw = '' THEN 0 WHEN regexp_full_match(b_raw, '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(b_raw AS DECIMAL(38,6)) / 100 END AS b,
    CASE WHEN i_raw = '' THEN 0 WHEN regexp_full_match(i_raw, '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(i_raw AS DECIMAL(38,6)) / 100 END AS i
  FROM f
), e AS (
  SELECT *, concat_ws(',', CASE WHEN day IS NULL THEN 'as_of_date' END, CASE WHEN b IS NULL THEN 'balance' END,
                      CASE WHEN i IS NULL THEN 'interest_income' END) AS bad_fields
  FROM t
)
SELECT file_name, line_number,
  CASE WHEN bad_fields = '' THEN account_id END AS account_id,
  CASE WHEN bad_fields = '' THEN customer_id END AS customer_id,
  CASE WHEN bad_fields = '' THEN upper(product_code) END AS product_code,
  CASE WHEN bad_fields = '' THEN 'BR' || CASE WHEN length(branch) >= 4 THEN branch ELSE lpad(branch, 4, '0') END END AS org_unit_id,
  CASE WHEN bad_fields = '' THEN day END AS as_of_date,
  CASE WHEN bad_fields = '' THEN CAST(b AS DECIMAL(18,6)) END AS balance,
  CASE WHEN bad_fields = '' THEN CAST(i AS DECIMAL(18,6)) END AS interest_income,
  bad_fields
FROM e
