WITH business AS (SELECT business_id, name, city, state, postal_code, latitude, longitude, stars, CAST(review_count AS INTEGER) AS review_count FROM biz_feed), review AS (SELECT review_id, business_id, user_id, stars, CAST(useful AS INTEGER) AS useful, CAST(funny AS INTEGER) AS funny, CAST(cool AS INTEGER) AS cool, text AS review_text, CAST(strptime(date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS review_date FROM review_feed WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL), liked AS (SELECT DISTINCT business_id FROM review WHERE contains(review_text, 'love') OR contains(review_text, 'like')) SELECT b.city, count(l.business_id) AS businesses FROM business b LEFT JOIN liked l USING (business_id) GROUP BY b.city ORDER BY businesses DESC
