-- The 16 profile columns of the feature job, in its order.
SELECT cust_id, company, province_id, city_id, district_id, membership_level, create_at, last_login_time,
       idno, biz_point, sex, marital_status, education_id, login_count, vocation, post
FROM customs
