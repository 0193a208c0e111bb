-- One status per batch execution.
SELECT execution_id, count(*) AS steps, count(*) FILTER (WHERE status = 'FAILED') AS failed,
       count(*) FILTER (WHERE status = 'SKIPPED') AS skipped,
       count(*) FILTER (WHERE status IN ('RUNNING', 'PENDING')) AS running,
       CASE WHEN count(*) FILTER (WHERE status IN ('RUNNING', 'PENDING')) > 0 THEN 'RUNNING'
            WHEN count(*) FILTER (WHERE status = 'FAILED') = 0 THEN 'COMPLETED'
            WHEN count(*) FILTER (WHERE status = 'FAILED') = count(*) THEN 'FAILED'
            ELSE 'PARTIAL' END AS status
FROM batch_execution_step GROUP BY execution_id
