-- Customer rows with null integers replaced by 0.
SELECT cust_id, coalesce(active, 0) AS active, company, coalesce(province_id, 0) AS province_id,
       coalesce(city_id, 0) AS city_id, coalesce(district_id, 0) AS district_id, coalesce(sex, 0) AS sex,
       coalesce(marital_status, 0) AS marital_status, coalesce(education_id, 0) AS education_id,
       coalesce(vocation, 0) AS vocation, coalesce(post, 0) AS post,
       coalesce(membership_level, 0) AS membership_level, coalesce(biz_point, 0) AS biz_point,
       coalesce(login_count, 0) AS login_count, create_at, last_login_time, idno
FROM customs
