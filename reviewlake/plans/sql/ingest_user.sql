WITH user_table AS (SELECT user_id, name, CAST(review_count AS INTEGER) AS review_count, CAST(strptime(member_since, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS member_since, CAST(useful AS INTEGER) AS useful, CAST(funny AS INTEGER) AS funny, CAST(cool AS INTEGER) AS cool, CAST(fans AS INTEGER) AS fans, average_stars FROM member_feed WHERE member_since IS NULL OR (regexp_full_match(member_since, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(member_since, '%Y-%m-%d %H:%M:%S') IS NOT NULL)) SELECT * FROM user_table
