-- All customers numbered 1..n in ascending key order.
SELECT cust_id, CAST(row_number() OVER (ORDER BY cust_id) AS INTEGER) AS uid
FROM (SELECT DISTINCT cust_id FROM customs WHERE cust_id IS NOT NULL)
