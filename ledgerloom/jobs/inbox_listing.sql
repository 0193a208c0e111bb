-- Inbox files with detected format, line count, bytes and first arrival.
SELECT file_name,
       CASE WHEN upper(file_name) LIKE '%INST_FIXED%' THEN 'INST_FIXED'
            WHEN upper(file_name) LIKE '%INST_CSV%' THEN 'INST_CSV'
            WHEN upper(file_name) LIKE '%GL_PIPE%' THEN 'GL_PIPE' END AS format,
       count(*) AS line_count, sum(octet_length(encode(coalesce(line, ''))) + 1) AS bytes,
       min(arrived_at) AS arrived_at
FROM inbox_lines GROUP BY file_name
