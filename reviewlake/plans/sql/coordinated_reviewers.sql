WITH visit AS (
    SELECT DISTINCT user_id, business_id, CAST(strptime(date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS at
    FROM review_feed
    WHERE business_id IS NOT NULL AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), met AS (
    SELECT DISTINCT a.user_id, b.user_id AS other_user_id, business_id
    FROM visit a JOIN visit b USING (business_id)
    WHERE a.user_id < b.user_id AND abs(epoch(a.at) - epoch(b.at)) <= 2592000
)
SELECT user_id, other_user_id, count(*) AS businesses, list(business_id ORDER BY business_id) AS business_ids
FROM met GROUP BY user_id, other_user_id HAVING count(*) >= 3
