-- Visits: a customer's clicks in order of time, ended by a pause of more than 30 minutes.
WITH w AS (SELECT DISTINCT log_file, line, string_split(rtrim(line, ' '), ' ') AS f FROM action_log),
t AS (SELECT CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(f[2] AS TIMESTAMP)
                  WHEN regexp_full_match(f[2], '[0-9]{4}/[0-9]{2}/[0-9]{2}-[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(replace(replace(f[2], '-', 'T'), '/', '-') AS TIMESTAMP)
                  WHEN regexp_full_match(f[2], '[0-9]{13}') THEN make_timestamp(CAST(f[2] AS BIGINT) * 1000) END AS click_time,
             CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS cust_id,
             CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS good_id,
             f[1] AS act, f[5] AS browse
      FROM w WHERE len(f) >= 5),
clicks AS (SELECT * FROM t WHERE click_time IS NOT NULL AND cust_id IS NOT NULL AND good_id IS NOT NULL),
g AS (SELECT *, click_time - lag(click_time) OVER (PARTITION BY cust_id ORDER BY click_time) > INTERVAL 30 MINUTE AS pause FROM clicks),
v AS (SELECT *, count(*) FILTER (WHERE pause) OVER (PARTITION BY cust_id ORDER BY click_time) AS visit FROM g)
SELECT cust_id, min(click_time) AS visit_start, max(click_time) AS visit_end, count(*) AS clicks, count(DISTINCT good_id) AS goods
FROM v GROUP BY cust_id, visit
