-- Every distinct customer with every good of the top-100 list.
WITH u AS (SELECT good_id, CAST(sum(buy_num) AS BIGINT) AS sellnum FROM order_items WHERE good_id IS NOT NULL GROUP BY good_id),
r AS (SELECT good_id, sellnum, CAST(row_number() OVER (ORDER BY sellnum DESC NULLS LAST, good_id ASC) AS INTEGER) AS rank FROM u),
t AS (SELECT * FROM r WHERE rank <= 100),
hot AS (SELECT c.cust_id, t.good_id, t.rank FROM (SELECT DISTINCT cust_id FROM customs) c CROSS JOIN t)
SELECT cust_id, good_id, rank FROM hot
