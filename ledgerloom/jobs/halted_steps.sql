-- Expected status of every step when a run halts after its first failure.
SELECT s.execution_id, s.step_order, s.status,
       CASE WHEN NOT coalesce(s.continue_on_error, false)
                 AND EXISTS (SELECT 1 FROM batch_execution_step p WHERE p.execution_id = s.execution_id
                             AND p.step_order < s.step_order AND p.status = 'FAILED')
            THEN 'SKIPPED' ELSE s.status END AS expected_status,
       (CASE WHEN NOT coalesce(s.continue_on_error, false)
                  AND EXISTS (SELECT 1 FROM batch_execution_step p WHERE p.execution_id = s.execution_id
                              AND p.step_order < s.step_order AND p.status = 'FAILED')
             THEN 'SKIPPED' ELSE s.status END) IS DISTINCT FROM s.status AS mismatch
FROM batch_execution_step s
