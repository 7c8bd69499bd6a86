-- Weight of each distinct action token of well-formed log lines.
WITH p AS (SELECT log_file, line, string_split(rtrim(line, ' '), ' ') AS f FROM action_log),
w AS (SELECT log_file, line, f[1] AS act, f[2] AS act_time, f[3] AS cust_id, f[4] AS good_id, f[5] AS browse
      FROM p WHERE len(f) >= 5)
SELECT act, CASE act WHEN 'BROWSE' THEN 1 WHEN 'COLLECT' THEN 2 WHEN 'BUYCAR' THEN 3 ELSE 8 END AS weight FROM (SELECT DISTINCT act FROM w)
