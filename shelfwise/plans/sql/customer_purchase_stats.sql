-- Order count and catalogue spend of every active customer, 0 for non-buyers.
WITH a AS (SELECT DISTINCT cust_id FROM customs WHERE active IS NOT NULL AND active <> 0),
bc AS (SELECT cust_id, count(*) AS buycount FROM shop_orders WHERE cust_id IS NOT NULL GROUP BY cust_id),
pay AS (
  SELECT o.cust_id, sum(i.buy_num * g.price) AS pay
  FROM order_items i JOIN shop_orders o ON o.ord_id = i.ord_id
  JOIN goods g ON g.good_id = i.good_id AND g.is_sale = 1
  GROUP BY o.cust_id
)
SELECT a.cust_id, coalesce(bc.buycount, 0) AS buycount, CAST(coalesce(pay.pay, 0) AS DECIMAL(38, 2)) AS pay
FROM a LEFT JOIN bc ON bc.cust_id = a.cust_id LEFT JOIN pay ON pay.cust_id = a.cust_id
