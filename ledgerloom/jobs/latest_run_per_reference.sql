-- Latest execution step per reference.
SELECT ref_id, execution_id, step_order, status, started_at
FROM (SELECT *, row_number() OVER (PARTITION BY ref_id ORDER BY started_at DESC, execution_id DESC, step_order DESC) AS rn
      FROM batch_execution_step WHERE started_at IS NOT NULL)
WHERE rn = 1
