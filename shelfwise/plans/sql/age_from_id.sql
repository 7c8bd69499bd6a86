-- Completed years on 2020-06-30 from the yyyyMMdd at characters 7-14 of idno.
SELECT cust_id, idno,
       CASE WHEN length(idno) >= 14 AND regexp_full_match(substr(idno, 7, 8), '[0-9]{8}')
            THEN 2020 - CAST(substr(idno, 7, 4) AS INTEGER)
                 - CASE WHEN 630 < CAST(substr(idno, 11, 4) AS INTEGER) THEN 1 ELSE 0 END
       END AS age
FROM (SELECT DISTINCT cust_id, idno FROM customs)
