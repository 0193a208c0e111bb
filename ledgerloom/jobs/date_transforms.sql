-- Date parsing and reformatting of the raw date text of fixed-width lines.
WITH f AS (
  SELECT file_name, line_number,
    regexp_replace(CASE WHEN length(coalesce(line, '')) >= 70 THEN substr(line, 61, 10) ELSE '' END, '^\s+|\s+$', '', 'g') AS t
  FROM inbox_lines WHERE file_name LIKE '%INST_FIXED%' AND line_number > 1
), d AS (
  SELECT *, CASE WHEN regexp_full_match(t, '\d{4}-\d{1,2}-\d{1,2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS DATE) END AS parsed FROM f
)
SELECT file_name, line_number, parsed, strftime(parsed, '%Y%m%d') AS ymd, strftime(parsed, '%d%m%Y') AS dmy FROM d
