-- Order lines of known orders whose good is in the catalogue, with buyer and current price.
SELECT i.ord_id, o.cust_id, i.good_id, i.buy_num, g.price
FROM order_items i
JOIN shop_orders o ON o.ord_id = i.ord_id
JOIN goods g ON g.good_id = i.good_id AND g.is_sale = 1
