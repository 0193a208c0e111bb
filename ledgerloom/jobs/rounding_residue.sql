WITH source AS (SELECT *, row_number() OVER () AS row_no FROM proc_inst_data WHERE balance <> 0),
shares AS (
  SELECT s.row_no, count(*) AS share_count, sum(round(s.balance::DECIMAL(26,6) * r.ratio, 2)) AS rounded_total, sum(r.ratio) AS ratios
  FROM source s JOIN ref_static_allocation r
    ON r.customer_id = s.customer_id AND r.status = 'APPROVED' AND (r.as_of_date IS NULL OR r.as_of_date = s.as_of_date)
  GROUP BY 1)
SELECT as_of_date, account_id, transaction_number, customer_id, balance, share_count,
       rounded_total::DECIMAL(38,2) AS rounded_total, round(balance::DECIMAL(26,6) * ratios::DECIMAL(12,6), 2)::DECIMAL(38,2) AS target_total,
       ((round(balance::DECIMAL(26,6) * ratios::DECIMAL(12,6), 2) - rounded_total) * 100)::BIGINT AS residue_cents
FROM source JOIN shares USING (row_no)
