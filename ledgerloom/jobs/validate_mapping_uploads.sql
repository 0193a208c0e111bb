WITH files AS (
  SELECT upload_batch_id, data_type, string_split(content, chr(10)) AS lines FROM upload_file WHERE data_type IN ('ORG_RECLASS', 'STATIC_ALLOC')),
cells AS (  -- quoted cells are matched whole
  SELECT upload_batch_id, data_type, n AS line_number,
         list_transform(regexp_extract_all(',' || lines[n], ',("([^"]|"")*"|[^,]*)'),
                        lambda c: nullif(CASE WHEN c[2] = '"' THEN replace(c[3:-2], '""', '"') ELSE c[2:] END, '')) AS cells
  FROM files, range(1, len(lines) + 1) r(n) WHERE n = 1 OR trim(lines[n]) <> ''),
required AS (SELECT * FROM (VALUES
  ('ORG_RECLASS', 'reclass_id'), ('ORG_RECLASS', 'source_org_unit_id'), ('ORG_RECLASS', 'target_org_unit_id'), ('ORG_RECLASS', 'as_of_date'),
  ('STATIC_ALLOC', 'alloc_id'), ('STATIC_ALLOC', 'target_dim'), ('STATIC_ALLOC', 'as_of_date')) v(data_type, column_name)),
headers AS (SELECT upload_batch_id, data_type, cells AS header FROM cells WHERE line_number = 1),
missing AS (
  SELECT upload_batch_id, column_name FROM headers JOIN required USING (data_type) WHERE NOT list_contains(header, column_name)),
named AS (
  SELECT upload_batch_id, data_type, column_name, c.cells[list_position(header, column_name)] AS value
  FROM cells c JOIN headers USING (upload_batch_id, data_type)
  JOIN (FROM required UNION ALL SELECT data_type, 'ratio' FROM required GROUP BY 1) USING (data_type)
  WHERE line_number > 1 AND upload_batch_id NOT IN (SELECT upload_batch_id FROM missing)),
found AS (
  SELECT upload_batch_id, 'null_check' AS rule, column_name, NULL::VARCHAR AS value, 'error' AS severity FROM named WHERE value IS NULL AND column_name <> 'ratio'
  UNION ALL
  SELECT upload_batch_id, 'dimension_lookup', column_name, value, 'error' FROM named
  WHERE column_name IN ('source_org_unit_id', 'target_org_unit_id') AND value NOT IN (SELECT org_unit_id FROM dim_org_unit WHERE org_unit_id IS NOT NULL)
  UNION ALL
  SELECT upload_batch_id, 'numeric_range', column_name, NULL, 'warning' FROM named
  WHERE column_name = 'ratio' AND regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND NOT value::DOUBLE BETWEEN 0 AND 1)
SELECT upload_batch_id, 'required_columns' AS rule, column_name, NULL::VARCHAR AS value, 1 AS violation_count, 'error' AS severity FROM missing
UNION ALL
SELECT upload_batch_id, rule, column_name, value, count(*), severity FROM found GROUP BY ALL
