-- Numeric conversions of the raw balance text of fixed-width lines.
WITH f AS (
  SELECT file_name, line_number,
    regexp_replace(CASE WHEN length(coalesce(line, '')) >= 90 THEN substr(line, 71, 20) ELSE '' END, '^\s+|\s+$', '', 'g') AS t
  FROM inbox_lines WHERE file_name LIKE '%INST_FIXED%' AND line_number > 1
), n AS (
  SELECT *, CASE WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(t AS DOUBLE) END AS x FROM f
)
SELECT file_name, line_number, coalesce(CAST(trunc(x) AS BIGINT), 0) AS as_int, coalesce(x, 0.0) AS as_float,
       round(coalesce(x, 0.0) / 100, 2) AS cents_to_units, CAST(floor(coalesce(x, 0.0) / 1000) AS BIGINT) AS floor_k,
       ((coalesce(CAST(trunc(x) AS BIGINT), 0) % 7) + 7) % 7 AS mod7
FROM n
