WITH rights AS (SELECT user_id, bool_or(can_make) AS may_submit, bool_or(can_check) AS may_review FROM user_group WHERE is_active GROUP BY 1),
uploads AS (
  SELECT u.*, coalesce(m.may_submit, false) AS may_submit, coalesce(c.may_review, false) AS may_review, status IN ('APPROVED', 'REJECTED', 'PROCESSED') AS reviewed
  FROM upload_batch u LEFT JOIN rights m ON m.user_id = u.maker_id LEFT JOIN rights c ON c.user_id = u.checker_id)
SELECT upload_batch_id, 'MAKER_NOT_ALLOWED' AS breach, maker_id AS user_id FROM uploads WHERE (reviewed OR status = 'PENDING') AND NOT may_submit
UNION ALL SELECT upload_batch_id, 'CHECKER_MISSING', NULL FROM uploads WHERE reviewed AND checker_id IS NULL
UNION ALL SELECT upload_batch_id, 'CHECKER_NOT_ALLOWED', checker_id FROM uploads WHERE reviewed AND checker_id IS NOT NULL AND NOT may_review
UNION ALL SELECT upload_batch_id, 'SELF_APPROVED', maker_id FROM uploads WHERE status IN ('APPROVED', 'PROCESSED') AND checker_id = maker_id
