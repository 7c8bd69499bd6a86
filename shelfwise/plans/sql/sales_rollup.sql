-- Orders, units and amount at six levels, each grouped by what its name says.
WITH l AS (SELECT ord_id, good_id, cat_id, CAST(date_trunc('month', ord_time) AS DATE) AS month, buy_num, buy_num * CAST(price AS DECIMAL(38,2)) AS amount
           FROM order_items JOIN shop_orders USING (ord_id) LEFT JOIN goods USING (good_id) WHERE good_id IS NOT NULL),
s AS (SELECT GROUPING(cat_id, good_id, month) AS left_out, cat_id, good_id, month, count(DISTINCT ord_id) AS orders,
             CAST(sum(buy_num) AS BIGINT) AS units, sum(amount) AS amount
      FROM l GROUP BY GROUPING SETS ((), (month), (cat_id), (cat_id, month), (cat_id, good_id), (cat_id, good_id, month)))
SELECT CASE left_out WHEN 7 THEN 'total' WHEN 6 THEN 'month' WHEN 3 THEN 'category' WHEN 2 THEN 'category_month' WHEN 1 THEN 'good' ELSE 'good_month' END AS level,
       cat_id, good_id, month, orders, units, amount FROM s WHERE orders > 0
