WITH user_table AS (SELECT user_id, name, CAST(review_count AS INTEGER) AS review_count, CAST(strptime(member_since, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS member_since, CAST(useful AS INTEGER) AS useful, CAST(funny AS INTEGER) AS funny, CAST(cool AS INTEGER) AS cool, CAST(fans AS INTEGER) AS fans, average_stars FROM member_feed WHERE member_since IS NULL OR (regexp_full_match(member_since, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(member_since, '%Y-%m-%d %H:%M:%S') IS NOT NULL)), user_friend AS (SELECT user_id, p.friend FROM member_feed, unnest(string_split(friends, ',')) AS p(friend) WHERE friends <> ''), elite_lists AS (SELECT user_id, string_split(elite, ',') AS pieces FROM member_feed WHERE elite <> ''), user_elite AS (SELECT user_id, CAST(trim(p, ' ') AS INTEGER) AS elite FROM elite_lists, unnest(pieces) AS u(p) WHERE NOT list_bool_or(list_transform(pieces, lambda x: NOT regexp_full_match(trim(x, ' '), '[+-]?[0-9]+')))), fr AS (SELECT user_id, list_sort(list(friend)) AS friends FROM user_friend GROUP BY user_id), el AS (SELECT user_id, list_sort(list(elite)) AS elite FROM user_elite GROUP BY user_id) SELECT u.*, fr.friends, el.elite FROM user_table u LEFT JOIN fr USING (user_id) LEFT JOIN el USING (user_id)
