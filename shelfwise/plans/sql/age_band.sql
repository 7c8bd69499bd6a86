-- Age on 2020-06-30 and its band: <10 -> 1, <18 -> 2, <23 -> 3, <35 -> 4, <50 -> 5, <70 -> 6, else 7.
WITH a AS (
  SELECT cust_id,
         CASE WHEN length(idno) >= 14 AND regexp_full_match(substr(idno, 7, 8), '[0-9]{8}')
              THEN 2020 - CAST(substr(idno, 7, 4) AS INTEGER)
                   - CASE WHEN 630 < CAST(substr(idno, 11, 4) AS INTEGER) THEN 1 ELSE 0 END
         END AS age
  FROM (SELECT DISTINCT cust_id, idno FROM customs)
)
SELECT cust_id, age,
       CASE WHEN age IS NULL THEN NULL WHEN age < 10 THEN 1 WHEN age < 18 THEN 2 WHEN age < 23 THEN 3
            WHEN age < 35 THEN 4 WHEN age < 50 THEN 5 WHEN age < 70 THEN 6 ELSE 7 END AS age_band
FROM a
