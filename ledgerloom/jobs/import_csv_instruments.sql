-- Accepted lines of the comma-separated instrument files, typed.
WITH l AS (
  SELECT file_name, line_number, coalesce(line, '') AS line FROM inbox_lines
  WHERE upper(file_name) LIKE '%INST_CSV%' AND line_number > 1
    AND regexp_replace(coalesce(line, ''), '^\s+|\s+$', '', 'g') <> ''
), s AS (
  SELECT file_name, line_number,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda x: regexp_replace(CASE WHEN starts_with(x, '"') AND ends_with(x, '"') AND length(x) >= 2
                                                 THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END,
                                            '^\s+|\s+$', '', 'g')) AS p
  FROM l
), f AS (
  SELECT file_name, line_number, coalesce(p[1], '') AS account_id, coalesce(p[2], '') AS customer_id,
         coalesce(p[3], '') AS product_code, coalesce(p[4], '') AS org_unit_id, coalesce(p[5], '') AS d_raw,
         coalesce(p[6], '') AS b_raw, coalesce(p[7], '') AS i_raw, coalesce(p[8], '') AS transaction_number
  FROM s
), t AS (
  SELECT *,
    CASE WHEN regexp_full_match(d_raw, '\d{4}-\d{1,2}-\d{1,2}') THEN CAST(try_strptime(d_raw, '%Y-%m-%d') AS DATE) END AS as_of_date,
    CASE WHEN b_raw = '' THEN 0 WHEN regexp_full_match(b_raw, '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(b_raw AS DECIMAL(38,6)) END AS balance,
    CASE WHEN i_raw = '' THEN 0 WHEN regexp_full_match(i_raw, '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(i_raw AS DECIMAL(38,6)) END AS interest_income
  FROM f
)
SELECT file_name, line_number, account_id, customer_id, product_code, org_unit_id, as_of_date, balance,
       interest_income, transaction_number
FROM t WHERE as_of_date IS NOT NULL AND balance IS NOT NULL AND interest_income IS NOT NULL
