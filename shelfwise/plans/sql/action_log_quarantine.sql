-- Each unusable log line with the first reason that applies.
WITH p AS (SELECT log_file, line, string_split(rtrim(line, ' '), ' ') AS f FROM action_log)
SELECT log_file, line,
       CASE WHEN len(f) < 5 THEN 'fields'
            WHEN NOT regexp_full_match(f[3], '[+-]?[0-9]+') OR TRY_CAST(f[3] AS BIGINT) IS NULL THEN 'cust_id'
            WHEN NOT regexp_full_match(f[4], '[+-]?[0-9]+') OR TRY_CAST(f[4] AS BIGINT) IS NULL THEN 'good_id'
       END AS reason
FROM p
WHERE len(f) < 5
   OR NOT regexp_full_match(f[3], '[+-]?[0-9]+') OR TRY_CAST(f[3] AS BIGINT) IS NULL
   OR NOT regexp_full_match(f[4], '[+-]?[0-9]+') OR TRY_CAST(f[4] AS BIGINT) IS NULL
