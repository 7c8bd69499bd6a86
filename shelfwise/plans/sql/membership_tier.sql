-- Membership tier of each distinct customer: <100 -> 1, <500 -> 2, <1000 -> 3, else 4; null stays null.
SELECT cust_id, membership_level,
       CASE WHEN membership_level IS NULL THEN NULL
            WHEN membership_level < 100 THEN 1
            WHEN membership_level < 500 THEN 2
            WHEN membership_level < 1000 THEN 3
            ELSE 4 END AS mslevel
FROM (SELECT DISTINCT cust_id, membership_level FROM customs)
