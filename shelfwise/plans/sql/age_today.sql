-- Completed years on today's UTC date from the yyyyMMdd at characters 7-14 of idno.
WITH d AS (SELECT CAST(timezone('UTC', now()) AS DATE) AS today)
SELECT cust_id,
       CASE WHEN length(idno) >= 14 AND regexp_full_match(substr(idno, 7, 8), '[0-9]{8}')
            THEN CAST(year(today) AS INTEGER) - CAST(substr(idno, 7, 4) AS INTEGER)
                 - CASE WHEN month(today) * 100 + day(today) < CAST(substr(idno, 11, 4) AS INTEGER) THEN 1 ELSE 0 END
       END AS age
FROM (SELECT DISTINCT cust_id, idno FROM customs), d
