-- Text functions of the transform language over every inbox line.
SELECT file_name, line_number, upper(v) AS upper_v, regexp_replace(v, '^\s+|\s+$', '', 'g') AS trimmed,
       left(v, 5) AS left5, right(v, 4) AS right4, substr(v, 3, 6) AS sub,
       CASE WHEN length(v) >= 12 THEN v ELSE lpad(v, 12, '0') END AS padded,
       replace(v, '|', ';') AS replaced,
       CASE WHEN regexp_replace(v, '^\s+|\s+$', '', 'g') = '' THEN 'EMPTY' ELSE v END AS blank_default
FROM (SELECT file_name, line_number, coalesce(line, '') AS v FROM inbox_lines)
