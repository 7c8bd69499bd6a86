-- The 17 raw features of each active customer as one array of doubles.
WITH a AS (SELECT DISTINCT * FROM customs WHERE active IS NOT NULL AND active <> 0),
mins AS (SELECT min(create_at) AS mc, min(last_login_time) AS ml FROM a),
cc AS (SELECT company, count(*) AS n FROM a GROUP BY company),
codes AS (
  SELECT company, CAST(row_number() OVER (ORDER BY n DESC, company ASC) - 1 AS INTEGER) AS compId
  FROM cc WHERE company IS NOT NULL
  UNION ALL
  SELECT NULL, CAST((SELECT count(*) FROM cc WHERE company IS NOT NULL) AS INTEGER) FROM cc WHERE company IS NULL
),
bc AS (SELECT cust_id, count(*) AS buycount FROM shop_orders WHERE cust_id IS NOT NULL GROUP BY cust_id),
pay AS (
  SELECT o.cust_id, sum(i.buy_num * g.price) AS pay
  FROM order_items i JOIN shop_orders o ON o.ord_id = i.ord_id
  JOIN goods g ON g.good_id = i.good_id AND g.is_sale = 1
  GROUP BY o.cust_id
),
ages AS (
  SELECT cust_id,
         CASE WHEN length(idno) >= 14 AND regexp_full_match(substr(idno, 7, 8), '[0-9]{8}')
              THEN 2020 - CAST(substr(idno, 7, 4) AS INTEGER)
                   - CASE WHEN 630 < CAST(substr(idno, 11, 4) AS INTEGER) THEN 1 ELSE 0 END
         END AS years
  FROM a
),
raw AS (
  SELECT a.cust_id,
    coalesce(a.province_id, 0) AS province_id, coalesce(a.city_id, 0) AS city_id,
    coalesce(a.district_id, 0) AS district_id, coalesce(a.sex, 0) AS sex,
    coalesce(a.marital_status, 0) AS marital_status, coalesce(a.education_id, 0) AS education_id,
    coalesce(a.vocation, 0) AS vocation, coalesce(a.post, 0) AS post,
    coalesce(codes.compId, 0) AS compId,
    coalesce(CASE WHEN a.membership_level IS NULL THEN NULL WHEN a.membership_level < 100 THEN 1
                  WHEN a.membership_level < 500 THEN 2 WHEN a.membership_level < 1000 THEN 3 ELSE 4 END, 0) AS mslevel,
    coalesce(CAST(date_diff('day', CAST(mins.mc AS DATE), CAST(a.create_at AS DATE)) AS INTEGER), 0) AS reg_date,
    coalesce(CAST(date_diff('day', CAST(mins.ml AS DATE), CAST(a.last_login_time AS DATE)) AS INTEGER), 0) AS lasttime,
    coalesce(CASE WHEN ages.years IS NULL THEN NULL WHEN ages.years < 10 THEN 1 WHEN ages.years < 18 THEN 2
                  WHEN ages.years < 23 THEN 3 WHEN ages.years < 35 THEN 4 WHEN ages.years < 50 THEN 5
                  WHEN ages.years < 70 THEN 6 ELSE 7 END, 0) AS age,
    coalesce(CASE WHEN a.biz_point IS NULL THEN NULL WHEN a.biz_point < 100 THEN 1
                  WHEN a.biz_point < 500 THEN 2 ELSE 3 END, 0) AS user_score,
    coalesce(CASE WHEN a.login_count IS NULL THEN NULL WHEN a.login_count < 500 THEN 1 ELSE 2 END, 0) AS logincount,
    coalesce(bc.buycount, 0) AS buycount,
    CAST(coalesce(pay.pay, 0) AS DECIMAL(38, 2)) AS pay
  FROM a CROSS JOIN mins
  JOIN ages ON ages.cust_id = a.cust_id
  LEFT JOIN codes ON codes.company IS NOT DISTINCT FROM a.company
  LEFT JOIN bc ON bc.cust_id = a.cust_id
  LEFT JOIN pay ON pay.cust_id = a.cust_id
)
SELECT cust_id, [CAST(province_id AS DOUBLE), CAST(city_id AS DOUBLE), CAST(district_id AS DOUBLE), CAST(sex AS DOUBLE), CAST(marital_status AS DOUBLE), CAST(education_id AS DOUBLE), CAST(vocation AS DOUBLE), CAST(post AS DOUBLE), CAST(compId AS DOUBLE), CAST(mslevel AS DOUBLE), CAST(reg_date AS DOUBLE), CAST(lasttime AS DOUBLE), CAST(age AS DOUBLE), CAST(user_score AS DOUBLE), CAST(logincount AS DOUBLE), CAST(buycount AS DOUBLE), CAST(pay AS DOUBLE)] AS orign_feature FROM raw
