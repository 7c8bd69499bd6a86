-- Customers per good who browse it, put it into the cart since and order it since, with median times from browsing.
WITH w AS (SELECT DISTINCT log_file, line, string_split(rtrim(line, ' '), ' ') AS f FROM action_log),
t AS (SELECT CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(f[2] AS TIMESTAMP)
                  WHEN regexp_full_match(f[2], '[0-9]{4}/[0-9]{2}/[0-9]{2}-[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(replace(replace(f[2], '-', 'T'), '/', '-') AS TIMESTAMP)
                  WHEN regexp_full_match(f[2], '[0-9]{13}') THEN make_timestamp(CAST(f[2] AS BIGINT) * 1000) END AS click_time,
             CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS cust_id,
             CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS good_id,
             f[1] AS act, f[5] AS browse
      FROM w WHERE len(f) >= 5),
clicks AS (SELECT * FROM t WHERE click_time IS NOT NULL AND cust_id IS NOT NULL AND good_id IS NOT NULL),
bought AS (SELECT DISTINCT ord_id, good_id, cust_id, ord_time FROM order_items JOIN shop_orders USING (ord_id)
           WHERE good_id IS NOT NULL AND cust_id IS NOT NULL),
b AS (SELECT cust_id, good_id, min(click_time) AS browse FROM clicks WHERE act = 'BROWSE' GROUP BY ALL),
c AS (SELECT cust_id, good_id, min(click_time) AS cart FROM clicks JOIN b USING (cust_id, good_id)
      WHERE act = 'BUYCAR' AND click_time >= b.browse GROUP BY ALL),
o AS (SELECT cust_id, good_id, min(ord_time) AS placed FROM bought JOIN c USING (cust_id, good_id) WHERE ord_time >= cart GROUP BY ALL)
SELECT good_id, count(browse) AS browsed, count(cart) AS carted, count(placed) AS ordered,
       median((epoch_us(cart) - epoch_us(browse)) / 1e6) AS cart_seconds, median((epoch_us(placed) - epoch_us(browse)) / 1e6) AS order_seconds
FROM b LEFT JOIN c USING (cust_id, good_id) LEFT JOIN o USING (cust_id, good_id) GROUP BY good_id
