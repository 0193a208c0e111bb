-- The 50 newest execution steps.
SELECT execution_id, step_order, task_type, ref_id, status, started_at, completed_at
FROM batch_execution_step WHERE started_at IS NOT NULL
ORDER BY started_at DESC, execution_id, step_order
LIMIT 50
