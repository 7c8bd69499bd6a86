-- Sum of quantity x current catalogue price per customer.
SELECT o.cust_id, CAST(sum(i.buy_num * g.price) AS DECIMAL(38, 2)) AS pay
FROM order_items i
JOIN shop_orders o ON o.ord_id = i.ord_id
JOIN goods g ON g.good_id = i.good_id AND g.is_sale = 1
WHERE o.cust_id IS NOT NULL
GROUP BY o.cust_id
