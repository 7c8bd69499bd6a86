-- Every sold good ranked by units descending, ties by smaller id, null units last.
WITH u AS (SELECT good_id, CAST(sum(buy_num) AS BIGINT) AS sellnum FROM order_items WHERE good_id IS NOT NULL GROUP BY good_id)
SELECT good_id, sellnum, CAST(row_number() OVER (ORDER BY sellnum DESC NULLS LAST, good_id ASC) AS INTEGER) AS rank FROM u
