-- Login tier of each distinct customer: <500 -> 1, else 2; null stays null.
SELECT cust_id, login_count,
       CASE WHEN login_count IS NULL THEN NULL
            WHEN login_count < 500 THEN 1
            ELSE 2 END AS logincount
FROM (SELECT DISTINCT cust_id, login_count FROM customs)
