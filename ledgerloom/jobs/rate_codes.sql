-- Distinct rate codes with their number of distinct (term, term unit) points.
SELECT interest_rate_code, count(DISTINCT (term, term_mult)) AS points
FROM ref_interest_rate GROUP BY interest_rate_code
