-- The 17 features of each active customer rescaled to (x - min) / (max - min), 0.5 if constant.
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
, b AS (SELECT min(CAST(province_id AS DOUBLE)) AS lo_province_id, max(CAST(province_id AS DOUBLE)) AS hi_province_id, min(CAST(city_id AS DOUBLE)) AS lo_city_id, max(CAST(city_id AS DOUBLE)) AS hi_city_id, min(CAST(district_id AS DOUBLE)) AS lo_district_id, max(CAST(district_id AS DOUBLE)) AS hi_district_id, min(CAST(sex AS DOUBLE)) AS lo_sex, max(CAST(sex AS DOUBLE)) AS hi_sex, min(CAST(marital_status AS DOUBLE)) AS lo_marital_status, max(CAST(marital_status AS DOUBLE)) AS hi_marital_status, min(CAST(education_id AS DOUBLE)) AS lo_education_id, max(CAST(education_id AS DOUBLE)) AS hi_education_id, min(CAST(vocation AS DOUBLE)) AS lo_vocation, max(CAST(vocation AS DOUBLE)) AS hi_vocation, min(CAST(post AS DOUBLE)) AS lo_post, max(CAST(post AS DOUBLE)) AS hi_post, min(CAST(compId AS DOUBLE)) AS lo_compId, max(CAST(compId AS DOUBLE)) AS hi_compId, min(CAST(mslevel AS DOUBLE)) AS lo_mslevel, max(CAST(mslevel AS DOUBLE)) AS hi_mslevel, min(CAST(reg_date AS DOUBLE)) AS lo_reg_date, max(CAST(reg_date AS DOUBLE)) AS hi_reg_date, min(CAST(lasttime AS DOUBLE)) AS lo_lasttime, max(CAST(lasttime AS DOUBLE)) AS hi_lasttime, min(CAST(age AS DOUBLE)) AS lo_age, max(CAST(age AS DOUBLE)) AS hi_age, min(CAST(user_score AS DOUBLE)) AS lo_user_score, max(CAST(user_score AS DOUBLE)) AS hi_user_score, min(CAST(logincount AS DOUBLE)) AS lo_logincount, max(CAST(logincount AS DOUBLE)) AS hi_logincount, min(CAST(buycount AS DOUBLE)) AS lo_buycount, max(CAST(buycount AS DOUBLE)) AS hi_buycount, min(CAST(pay AS DOUBLE)) AS lo_pay, max(CAST(pay AS DOUBLE)) AS hi_pay FROM raw)
SELECT r.cust_id, CASE WHEN b.hi_province_id = b.lo_province_id THEN 0.5 ELSE (CAST(r.province_id AS DOUBLE) - b.lo_province_id) / (b.hi_province_id - b.lo_province_id) END AS province_id, CASE WHEN b.hi_city_id = b.lo_city_id THEN 0.5 ELSE (CAST(r.city_id AS DOUBLE) - b.lo_city_id) / (b.hi_city_id - b.lo_city_id) END AS city_id, CASE WHEN b.hi_district_id = b.lo_district_id THEN 0.5 ELSE (CAST(r.district_id AS DOUBLE) - b.lo_district_id) / (b.hi_district_id - b.lo_district_id) END AS district_id, CASE WHEN b.hi_sex = b.lo_sex THEN 0.5 ELSE (CAST(r.sex AS DOUBLE) - b.lo_sex) / (b.hi_sex - b.lo_sex) END AS sex, CASE WHEN b.hi_marital_status = b.lo_marital_status THEN 0.5 ELSE (CAST(r.marital_status AS DOUBLE) - b.lo_marital_status) / (b.hi_marital_status - b.lo_marital_status) END AS marital_status, CASE WHEN b.hi_education_id = b.lo_education_id THEN 0.5 ELSE (CAST(r.education_id AS DOUBLE) - b.lo_education_id) / (b.hi_education_id - b.lo_education_id) END AS education_id, CASE WHEN b.hi_vocation = b.lo_vocation THEN 0.5 ELSE (CAST(r.vocation AS DOUBLE) - b.lo_vocation) / (b.hi_vocation - b.lo_vocation) END AS vocation, CASE WHEN b.hi_post = b.lo_post THEN 0.5 ELSE (CAST(r.post AS DOUBLE) - b.lo_post) / (b.hi_post - b.lo_post) END AS post, CASE WHEN b.hi_compId = b.lo_compId THEN 0.5 ELSE (CAST(r.compId AS DOUBLE) - b.lo_compId) / (b.hi_compId - b.lo_compId) END AS compId, CASE WHEN b.hi_mslevel = b.lo_mslevel THEN 0.5 ELSE (CAST(r.mslevel AS DOUBLE) - b.lo_mslevel) / (b.hi_mslevel - b.lo_mslevel) END AS mslevel, CASE WHEN b.hi_reg_date = b.lo_reg_date THEN 0.5 ELSE (CAST(r.reg_date AS DOUBLE) - b.lo_reg_date) / (b.hi_reg_date - b.lo_reg_date) END AS reg_date, CASE WHEN b.hi_lasttime = b.lo_lasttime THEN 0.5 ELSE (CAST(r.lasttime AS DOUBLE) - b.lo_lasttime) / (b.hi_lasttime - b.lo_lasttime) END AS lasttime, CASE WHEN b.hi_age = b.lo_age THEN 0.5 ELSE (CAST(r.age AS DOUBLE) - b.lo_age) / (b.hi_age - b.lo_age) END AS age, CASE WHEN b.hi_user_score = b.lo_user_score THEN 0.5 ELSE (CAST(r.user_score AS DOUBLE) - b.lo_user_score) / (b.hi_user_score - b.lo_user_score) END AS user_score, CASE WHEN b.hi_logincount = b.lo_logincount THEN 0.5 ELSE (CAST(r.logincount AS DOUBLE) - b.lo_logincount) / (b.hi_logincount - b.lo_logincount) END AS logincount, CASE WHEN b.hi_buycount = b.lo_buycount THEN 0.5 ELSE (CAST(r.buycount AS DOUBLE) - b.lo_buycount) / (b.hi_buycount - b.lo_buycount) END AS buycount, CASE WHEN b.hi_pay = b.lo_pay THEN 0.5 ELSE (CAST(r.pay AS DOUBLE) - b.lo_pay) / (b.hi_pay - b.lo_pay) END AS pay FROM raw r CROSS JOIN b
