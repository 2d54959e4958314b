WITH user_friend AS (SELECT user_id, p.friend FROM member_feed, unnest(string_split(friends, ',')) AS p(friend) WHERE friends <> '') SELECT * FROM user_friend
