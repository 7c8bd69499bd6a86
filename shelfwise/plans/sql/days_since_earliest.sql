-- Calendar days from the earliest active registration / last login to each active customer's own.
WITH a AS (SELECT DISTINCT cust_id, create_at, last_login_time FROM customs WHERE active IS NOT NULL AND active <> 0)
SELECT cust_id,
       CAST(date_diff('day', CAST((SELECT min(create_at) FROM a) AS DATE), CAST(create_at AS DATE)) AS INTEGER) AS reg_date,
       CAST(date_diff('day', CAST((SELECT min(last_login_time) FROM a) AS DATE), CAST(last_login_time AS DATE)) AS INTEGER) AS lasttime
FROM a
