-- Customer allocation sets whose ratio sum is off one by more than 0.001.
SELECT allocation_id, customer_id, sum(ratio) AS ratio_sum, count(*) AS row_count
FROM ref_static_allocation
GROUP BY allocation_id, customer_id
HAVING abs(sum(ratio) - 1) > 0.001
