-- Loyalty-points tier of each distinct customer: <100 -> 1, <500 -> 2, else 3; null stays null.
SELECT cust_id, biz_point,
       CASE WHEN biz_point IS NULL THEN NULL
            WHEN biz_point < 100 THEN 1
            WHEN biz_point < 500 THEN 2
            ELSE 3 END AS user_score
FROM (SELECT DISTINCT cust_id, biz_point FROM customs)
