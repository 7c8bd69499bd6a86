-- Counts of input rows that would stop or skew the recall jobs, one row per check.
WITH a AS (SELECT DISTINCT * FROM customs WHERE active IS NOT NULL AND active <> 0)
SELECT 'customs' AS table_name, 'null_company' AS check_name, CAST(count(*) FILTER (WHERE company IS NULL) AS BIGINT) AS bad_rows FROM a
UNION ALL
SELECT 'customs', 'bad_idno', CAST(count(*) FILTER (WHERE NOT coalesce(length(idno) >= 14 AND regexp_full_match(substr(idno, 7, 8), '[0-9]{8}'), false)) AS BIGINT) FROM a
UNION ALL
SELECT 'customs', 'null_active', CAST(count(*) FILTER (WHERE active IS NULL) AS BIGINT) FROM customs
UNION ALL
SELECT 'customs', 'repeated_key', CAST(count(*) - count(DISTINCT cust_id) AS BIGINT) FROM customs
UNION ALL
SELECT 'goods', 'null_is_sale', CAST(count(*) FILTER (WHERE is_sale IS NULL) AS BIGINT) FROM goods
UNION ALL
SELECT 'order_items', 'null_good', CAST(count(*) FILTER (WHERE good_id IS NULL) AS BIGINT) FROM order_items
UNION ALL
SELECT 'order_items', 'null_buy_num', CAST(count(*) FILTER (WHERE buy_num IS NULL) AS BIGINT) FROM order_items
UNION ALL
SELECT 'action_log', 'malformed', CAST(count(*) FILTER (WHERE len(string_split(rtrim(line, ' '), ' ')) < 5) AS BIGINT) FROM action_log
