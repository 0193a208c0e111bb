-- Every bad field of rejected fixed-width instrument lines.
WITH l AS (
  SELECT file_name, line_number, coalesce(line, '') AS line FROM inbox_lines
  WHERE upper(file_name) LIKE '%INST_FIXED%' AND line_number > 1
    AND regexp_replace(coalesce(line, ''), '^\s+|\s+$', '', 'g') <> ''
), f AS (
  SELECT file_name, line_number,
    regexp_replace(CASE WHEN length(line) >= 70 THEN substr(line, 61, 10) ELSE '' END, '^\s+|\s+$', '', 'g') AS d_raw,
    regexp_replace(CASE WHEN length(line) >= 90 THEN substr(line, 71, 20) ELSE '' END, '^\s+|\s+$', '', 'g') AS b_raw,
    regexp_replace(CASE WHEN length(line) >= 110 THEN substr(line, 91, 20) ELSE '' END, '^\s+|\s+$', '', 'g') AS i_raw
  FROM l
)
SELECT file_name, line_number, 'as_of_date' AS field_name, d_raw AS raw_value FROM f
WHERE NOT regexp_full_match(d_raw, '\d{4}-\d{1,2}-\d{1,2}') OR try_strptime(d_raw, '%Y-%m-%d') IS NULL
UNION ALL
SELECT file_name, line_number, 'balance', b_raw FROM f
WHERE b_raw <> '' AND NOT regexp_full_match(b_raw, '[+-]?(\d+\.?\d*|\.\d+)')
UNION ALL
SELECT file_name, line_number, 'interest_income', i_raw FROM f
WHERE i_raw <> '' AND NOT regexp_full_match(i_raw, '[+-]?(\d+\.?\d*|\.\d+)')
