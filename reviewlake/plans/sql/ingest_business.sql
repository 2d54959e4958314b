WITH business AS (SELECT business_id, name, city, state, postal_code, latitude, longitude, stars, CAST(review_count AS INTEGER) AS review_count FROM biz_feed) SELECT * FROM business
