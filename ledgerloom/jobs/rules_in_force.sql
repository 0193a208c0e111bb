-- Rule in force per (product, component) of model 1: active row with the highest id.
SELECT product_code, component, id, rate_code, term, term_mult, avg_period, avg_period_mult, method
FROM (SELECT *, row_number() OVER (PARTITION BY product_code, component ORDER BY id DESC) AS rn
      FROM ftp_model_rule WHERE ftp_model_id = 1 AND is_active)
WHERE rn = 1
