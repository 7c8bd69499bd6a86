-- Order headers per non-null customer.
SELECT cust_id, count(*) AS buycount FROM shop_orders WHERE cust_id IS NOT NULL GROUP BY cust_id
