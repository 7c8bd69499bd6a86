-- Catalogue goods numbered 1..n in ascending key order.
SELECT good_id, CAST(row_number() OVER (ORDER BY good_id) AS INTEGER) AS gid
FROM (SELECT DISTINCT good_id FROM goods WHERE is_sale = 1 AND good_id IS NOT NULL)
