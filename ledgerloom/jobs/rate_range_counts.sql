-- Curve points outside the term and rate bounds.
SELECT 'term' AS column_name, count(*) FILTER (WHERE term < 1) AS below_min, 0 AS above_max FROM ref_interest_rate
UNION ALL
SELECT 'rate', count(*) FILTER (WHERE rate < -1), count(*) FILTER (WHERE rate > 10) FROM ref_interest_rate
