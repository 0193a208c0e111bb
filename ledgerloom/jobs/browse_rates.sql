-- Approved SWAP_CURVE points with a yearly term, in the four-key order.
SELECT effective_date, interest_rate_code, term, term_mult, rate, status
FROM ref_interest_rate
WHERE interest_rate_code = 'SWAP_CURVE' AND term_mult = 'Y' AND status = 'APPROVED'
ORDER BY interest_rate_code, term_mult, term, effective_date DESC
