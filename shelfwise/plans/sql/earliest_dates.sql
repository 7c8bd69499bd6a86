-- Active customers' dates with the earliest registration and last login over all of them.
WITH a AS (SELECT DISTINCT cust_id, create_at, last_login_time FROM customs WHERE active IS NOT NULL AND active <> 0)
SELECT cust_id, create_at, last_login_time,
       (SELECT min(create_at) FROM a) AS min_create_at,
       (SELECT min(last_login_time) FROM a) AS min_last_login
FROM a
