-- The buyer's last click on each good ordered, at or before the order.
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
m AS (SELECT b.*, c.click_time, c.act, c.browse,
             row_number() OVER (PARTITION BY ord_id, b.good_id ORDER BY c.click_time DESC NULLS LAST, c.act, c.browse) AS place
      FROM bought b LEFT JOIN clicks c ON b.cust_id = c.cust_id AND b.good_id = c.good_id AND c.click_time <= b.ord_time)
SELECT ord_id, good_id, cust_id, ord_time, click_time, act, browse FROM m WHERE place = 1
