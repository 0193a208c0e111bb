-- Format, good lines and bad fields of every inbox file, counted from the raw text.
WITH l AS (
  SELECT file_name, line_number, coalesce(line, '') AS line FROM inbox_lines
  UNION ALL SELECT file_name, line_number, coalesce(line, '') FROM inbox_fixed_lines
), n AS (
  SELECT *, CASE WHEN upper(file_name) LIKE '%INST\_FIXED%' ESCAPE '\' THEN 'INST_FIXED' WHEN upper(file_name) LIKE '%LOAN\_FIXED%' ESCAPE '\' THEN 'LOAN_FIXED'
                 WHEN upper(file_name) LIKE '%GL\_FIXED%' ESCAPE '\' THEN 'GL_FIXED' WHEN upper(file_name) LIKE '%INST\_CSV%' ESCAPE '\' THEN 'INST_CSV'
                 WHEN upper(file_name) LIKE '%GL\_PIPE%' ESCAPE '\' THEN 'GL_PIPE' END AS format_id
  FROM l
), places(format_id, kind, start, length) AS (
  VALUES ('INST_FIXED', 'date', 61, 10), ('INST_FIXED', 'cents', 71, 20), ('INST_FIXED', 'cents', 91, 20),
         ('LOAN_FIXED', 'compact', 51, 8), ('LOAN_FIXED', 'cents', 59, 18), ('LOAN_FIXED', 'cents', 77, 15),
         ('GL_FIXED', 'date', 36, 10), ('GL_FIXED', 'cents', 46, 20), ('GL_FIXED', 'cents', 66, 20), ('GL_FIXED', 'cents', 86, 15)
), columns_at(format_id, kind, place) AS (VALUES ('INST_CSV', 'date', 5), ('INST_CSV', 'units', 6), ('INST_CSV', 'units', 7)
), names(format_id, kind, name) AS (VALUES ('GL_PIPE', 'date', 'AS_OF_DATE'), ('GL_PIPE', 'units', 'DEBIT'), ('GL_PIPE', 'units', 'CREDIT'), ('GL_PIPE', 'units', 'BALANCE')
), body AS (
  SELECT * FROM n WHERE line_number > 1 AND regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
), headers AS (
  SELECT file_name, list_transform(string_split(line, '|'), lambda x: upper(trim(x))) AS header FROM n WHERE format_id = 'GL_PIPE' AND line_number = 1
), fields AS (
  SELECT file_name, line_number, kind, CASE WHEN length(line) >= start + length - 1 THEN substr(line, start, length) ELSE '' END AS v
  FROM body JOIN places p USING (format_id)
  UNION ALL
  SELECT file_name, line_number, kind, coalesce(replace(trim(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)[place], '"'), '""', '"'), '')
  FROM body JOIN columns_at USING (format_id)
  UNION ALL
  SELECT file_name, line_number, kind, coalesce(CASE WHEN list_position(header, name) > 0 THEN string_split(line, '|')[list_position(header, name)] END, '')
  FROM body JOIN names USING (format_id) LEFT JOIN headers USING (file_name)
), trimmed AS (SELECT file_name, line_number, kind, regexp_replace(v, '^\s+|\s+$', '', 'g') AS v FROM fields
), checked AS (
  SELECT file_name, line_number, CASE
    WHEN kind = 'date' THEN NOT regexp_full_match(v, '\d{4}-\d{1,2}-\d{1,2}') OR try_strptime(v, '%Y-%m-%d') IS NULL
    WHEN kind = 'compact' THEN NOT regexp_full_match(v, '\d{8}') OR try_strptime(v, '%Y%m%d') IS NULL
    WHEN v = '' THEN false
    WHEN NOT regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)') THEN true
    ELSE TRY_CAST(TRY_CAST(v AS DECIMAL(38,6)) / CASE kind WHEN 'cents' THEN 100 ELSE 1 END AS DECIMAL(18,6)) IS NULL END AS bad
  FROM trimmed
), per_line AS (SELECT file_name, line_number, count(*) FILTER (bad) AS errors FROM checked GROUP BY ALL
), per_file AS (SELECT file_name, count(*) FILTER (errors = 0) AS row_count, sum(errors) AS error_count FROM per_line GROUP BY 1)
SELECT file_name, format_id, coalesce(row_count, 0) AS row_count, coalesce(error_count, 0)::BIGINT AS error_count,
       CASE WHEN row_count > 0 THEN 'COMPLETED' ELSE 'FAILED' END AS status
FROM (SELECT DISTINCT file_name, format_id FROM n) LEFT JOIN per_file USING (file_name)
