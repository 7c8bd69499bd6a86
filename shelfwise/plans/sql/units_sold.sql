-- Units sold per good over all order lines.
SELECT good_id, CAST(sum(buy_num) AS BIGINT) AS sellnum FROM order_items WHERE good_id IS NOT NULL GROUP BY good_id
