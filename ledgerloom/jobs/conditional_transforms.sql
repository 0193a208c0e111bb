-- Conditional, membership and fallback expressions over product and org codes of fixed-width lines.
WITH f AS (
  SELECT file_name, line_number,
    regexp_replace(CASE WHEN length(coalesce(line, '')) >= 45 THEN substr(line, 36, 10) ELSE '' END, '^\s+|\s+$', '', 'g') AS p,
    regexp_replace(CASE WHEN length(coalesce(line, '')) >= 60 THEN substr(line, 46, 15) ELSE '' END, '^\s+|\s+$', '', 'g') AS o
  FROM inbox_lines WHERE file_name LIKE '%INST_FIXED%' AND line_number > 1
)
SELECT file_name, line_number,
       CASE WHEN p IN ('DEPOSIT', 'SAVINGS', 'TERM_DEP') THEN 'Y' ELSE 'N' END AS is_deposit,
       CASE WHEN starts_with(o, 'ORG-B') THEN 'BR' || CASE WHEN length(right(o, 3)) >= 4 THEN right(o, 3) ELSE lpad(right(o, 3), 4, '0') END
            ELSE o END AS branch_code,
       CASE WHEN p = '' THEN 'UNKNOWN' ELSE upper(p) END AS product_or_default
FROM f
