-- Steps and uploads per status, overall and in the 7 days before 2026-01-02.
SELECT 'step' AS source, status, count(*) AS total,
       count(*) FILTER (WHERE started_at >= TIMESTAMPTZ '2025-12-26 00:00:00+00' AND started_at < TIMESTAMPTZ '2026-01-02 00:00:00+00') AS recent
FROM batch_execution_step GROUP BY status
UNION ALL
SELECT 'upload', status, count(*),
       count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2025-12-26 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-01-02 00:00:00+00')
FROM upload_batch GROUP BY status
