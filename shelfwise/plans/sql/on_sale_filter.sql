-- Goods flagged as on sale.
SELECT * FROM goods WHERE is_sale = 1
