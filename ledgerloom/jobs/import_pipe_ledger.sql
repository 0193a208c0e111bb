-- Accepted lines of the pipe-separated ledger files, columns mapped by header name.
WITH h AS (
  SELECT file_name, list_transform(string_split(coalesce(line, ''), '|'),
                                   lambda x: upper(regexp_replace(x, '^\s+|\s+$', '', 'g'))) AS hdr
  FROM inbox_lines WHERE upper(file_name) LIKE '%GL_PIPE%' AND line_number = 1
), l AS (
  SELECT l.file_name, l.line_number, string_split(coalesce(l.line, ''), '|') AS p, h.hdr
  FROM inbox_lines l LEFT JOIN h USING (file_name)
  WHERE upper(l.file_name) LIKE '%GL_PIPE%' AND l.line_number > 1
    AND regexp_replace(coalesce(l.line, ''), '^\s+|\s+$', '', 'g') <> ''
), f AS (
  SELECT file_name, line_number,
    regexp_replace(coalesce(p[list_position(hdr, 'GL_ACCOUNT')], ''), '^\s+|\s+$', '', 'g') AS gl_account,
    regexp_replace(coalesce(p[list_position(hdr, 'ORG_UNIT')], ''), '^\s+|\s+$', '', 'g') AS org_unit_id,
    regexp_replace(coalesce(p[list_position(hdr, 'AS_OF_DATE')], ''), '^\s+|\s+$', '', 'g') AS d_raw,
    regexp_replace(coalesce(p[list_position(hdr, 'DEBIT')], ''), '^\s+|\s+$', '', 'g') AS de_raw,
    regexp_replace(coalesce(p[list_position(hdr, 'CREDIT')], ''), '^\s+|\s+$', '', 'g') AS cr_raw,
    regexp_replace(coalesce(p[list_position(hdr, 'BALANCE')], ''), '^\s+|\s+$', '', 'g') AS b_raw,
    regexp_replace(coalesce(p[list_position(hdr, 'FIN_ELEMENT')], ''), '^\s+|\s+$', '', 'g') AS financial_element
  FROM l
), t AS (
  SELECT *,
    CASE WHEN regexp_full_match(d_raw, '\d{4}-\d{1,2}-\d{1,2}') THEN CAST(try_strptime(d_raw, '%Y-%m-%d') AS DATE) END AS as_of_date,
    CASE WHEN de_raw = '' THEN 0 WHEN regexp_full_match(de_raw, '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(de_raw AS DECIMAL(38,6)) END AS debit,
    CASE WHEN cr_raw = '' THEN 0 WHEN regexp_full_match(cr_raw, '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(cr_raw AS DECIMAL(38,6)) END AS credit,
    CASE WHEN b_raw = '' THEN 0 WHEN regexp_full_match(b_raw, '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(b_raw AS DECIMAL(38,6)) END AS balance
  FROM f
)
SELECT file_name, line_number, gl_account, org_unit_id, as_of_date, debit, credit, balance, financial_element
FROM t WHERE as_of_date IS NOT NULL AND debit IS NOT NULL AND credit IS NOT NULL AND balance IS NOT NULL
