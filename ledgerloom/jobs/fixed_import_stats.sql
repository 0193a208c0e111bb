-- Per-file counts of the fixed-width instrument import.
WITH files AS (
  SELECT DISTINCT file_name FROM inbox_lines WHERE upper(file_name) LIKE '%INST_FIXED%'
), l AS (
  SELECT file_name, line_number, coalesce(line, '') AS line FROM inbox_lines
  WHERE upper(file_name) LIKE '%INST_FIXED%' AND line_number > 1
    AND regexp_replace(coalesce(line, ''), '^\s+|\s+$', '', 'g') <> ''
), f AS (
  SELECT file_name, length(line) AS n,
    regexp_replace(CASE WHEN length(line) >= 70 THEN substr(line, 61, 10) ELSE '' END, '^\s+|\s+$', '', 'g') AS d_raw,
    regexp_replace(CASE WHEN length(line) >= 90 THEN substr(line, 71, 20) ELSE '' END, '^\s+|\s+$', '', 'g') AS b_raw,
    regexp_replace(CASE WHEN length(line) >= 110 THEN substr(line, 91, 20) ELSE '' END, '^\s+|\s+$', '', 'g') AS i_raw
  FROM l
), g AS (
  SELECT file_name, n,
    (NOT regexp_full_match(d_raw, '\d{4}-\d{1,2}-\d{1,2}') OR try_strptime(d_raw, '%Y-%m-%d') IS NULL
     OR (b_raw <> '' AND NOT regexp_full_match(b_raw, '[+-]?(\d+\.?\d*|\.\d+)'))
     OR (i_raw <> '' AND NOT regexp_full_match(i_raw, '[+-]?(\d+\.?\d*|\.\d+)'))) AS bad
  FROM f
), s AS (
  SELECT file_name, count(*) AS data_lines, count(*) FILTER (WHERE NOT bad) AS loaded,
         count(*) FILTER (WHERE bad) AS rejected, count(*) FILTER (WHERE n < 110) AS short_lines
  FROM g GROUP BY file_name
)
SELECT files.file_name, coalesce(data_lines, 0) AS data_lines, coalesce(loaded, 0) AS loaded,
       coalesce(rejected, 0) AS rejected, coalesce(short_lines, 0) AS short_lines,
       CASE WHEN coalesce(loaded, 0) >= 1 THEN 'COMPLETED' ELSE 'FAILED' END AS status
FROM files LEFT JOIN s USING (file_name)
