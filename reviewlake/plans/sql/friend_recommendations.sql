WITH review AS (
    SELECT review_id, business_id, user_id, stars, CAST(strptime(date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS review_date
    FROM review_feed
    WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), members AS (
    SELECT user_id, friends FROM member_feed
    WHERE member_since IS NULL
       OR regexp_full_match(member_since, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(member_since, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), pairs AS (
    SELECT DISTINCT m.user_id, trim(f, ' ') AS friend
    FROM members m, unnest(string_split(friends, ',')) AS u(f) WHERE friends <> '' AND trim(f, ' ') <> m.user_id
), liked AS (
    SELECT user_id AS friend, business_id FROM review JOIN (SELECT DISTINCT business_id FROM biz_feed) USING (business_id)
    WHERE stars IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id, business_id
    HAVING arg_max(stars, (review_date, stars)) >= 4
), counted AS (
    SELECT user_id, business_id, count(*) AS friends FROM pairs JOIN liked USING (friend) GROUP BY user_id, business_id
), placed AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY friends DESC, business_id) AS INTEGER) AS position
    FROM counted c WHERE NOT EXISTS (
        SELECT 1 FROM review r WHERE r.user_id = c.user_id AND r.business_id = c.business_id)
)
SELECT user_id, position, business_id, friends FROM placed WHERE position <= 10
