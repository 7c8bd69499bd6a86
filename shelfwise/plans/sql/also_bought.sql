WITH baskets AS (SELECT DISTINCT ord_id, good_id FROM order_items WHERE good_id IS NOT NULL),
pairs AS (
    SELECT a.good_id, b.good_id AS other_id, count(*) AS orders
    FROM baskets a JOIN baskets b ON a.ord_id = b.ord_id AND a.good_id <> b.good_id
    WHERE b.good_id IN (SELECT good_id FROM goods WHERE is_sale = 1)
    GROUP BY ALL
)
SELECT good_id, other_id, orders, CAST(row_number() OVER (PARTITION BY good_id ORDER BY orders DESC, other_id) AS INT) AS rank
FROM pairs
QUALIFY rank <= 30
