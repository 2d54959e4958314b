WITH review AS (SELECT review_id, business_id, user_id, stars, CAST(useful AS INTEGER) AS useful, CAST(funny AS INTEGER) AS funny, CAST(cool AS INTEGER) AS cool, text AS review_text, CAST(strptime(date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS review_date FROM review_feed WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL) SELECT review_id, count(DISTINCT review_date) AS dates FROM review GROUP BY review_id HAVING count(DISTINCT review_date) > 1
