-- Customer integer columns as doubles, key unchanged.
SELECT cust_id, CAST(active AS DOUBLE) AS active, CAST(province_id AS DOUBLE) AS province_id,
       CAST(city_id AS DOUBLE) AS city_id, CAST(district_id AS DOUBLE) AS district_id, CAST(sex AS DOUBLE) AS sex,
       CAST(marital_status AS DOUBLE) AS marital_status, CAST(education_id AS DOUBLE) AS education_id,
       CAST(vocation AS DOUBLE) AS vocation, CAST(post AS DOUBLE) AS post,
       CAST(membership_level AS DOUBLE) AS membership_level, CAST(biz_point AS DOUBLE) AS biz_point,
       CAST(login_count AS DOUBLE) AS login_count
FROM customs
