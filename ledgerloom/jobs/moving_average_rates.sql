-- Mean approved curve rate over every rule's window ending 2025-06-30.
WITH w AS (
  SELECT id, rate_code, term, term_mult,
         CAST(CASE avg_period_mult
              WHEN 'M' THEN DATE '2025-06-30' - to_months(avg_period)
              WHEN 'Y' THEN DATE '2025-06-30' - to_years(avg_period)
              ELSE DATE '2025-06-30' - to_days(avg_period) END AS DATE) AS start_date
  FROM ftp_model_rule
)
SELECT w.id, w.start_date, CASE WHEN count(r.rate) > 0 THEN CAST(sign(CAST(CAST(sum(r.rate) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * ((abs(CAST(CAST(sum(r.rate) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) * 2 + count(r.rate)) // (2 * count(r.rate))) AS DECIMAL(38,0)) * 0.000001 END AS avg_rate, count(r.rate) AS rate_count
FROM w LEFT JOIN ref_interest_rate r
  ON r.status = 'APPROVED' AND r.interest_rate_code = w.rate_code AND r.term = w.term
 AND r.term_mult = w.term_mult AND r.effective_date BETWEEN w.start_date AND DATE '2025-06-30'
GROUP BY w.id, w.start_date
