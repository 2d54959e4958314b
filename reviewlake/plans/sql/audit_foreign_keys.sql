WITH business AS (SELECT business_id, name, city, state, postal_code, latitude, longitude, stars, CAST(review_count AS INTEGER) AS review_count FROM biz_feed), business_category AS (SELECT business_id, p.category FROM biz_feed, unnest(string_split(categories, ',')) AS p(category) WHERE categories <> ''), user_table AS (SELECT user_id, name, CAST(review_count AS INTEGER) AS review_count, CAST(strptime(member_since, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS member_since, CAST(useful AS INTEGER) AS useful, CAST(funny AS INTEGER) AS funny, CAST(cool AS INTEGER) AS cool, CAST(fans AS INTEGER) AS fans, average_stars FROM member_feed WHERE member_since IS NULL OR (regexp_full_match(member_since, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(member_since, '%Y-%m-%d %H:%M:%S') IS NOT NULL)), tip AS (SELECT business_id, user_id, text AS tip_text, CAST(strptime(date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS tip_date, CAST(compliment_count AS INTEGER) AS compliment_count FROM tip_feed WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL), user_friend AS (SELECT user_id, p.friend FROM member_feed, unnest(string_split(friends, ',')) AS p(friend) WHERE friends <> ''), elite_lists AS (SELECT user_id, string_split(elite, ',') AS pieces FROM member_feed WHERE elite <> ''), user_elite AS (SELECT user_id, CAST(trim(p, ' ') AS INTEGER) AS elite FROM elite_lists, unnest(pieces) AS u(p) WHERE NOT list_bool_or(list_transform(pieces, lambda x: NOT regexp_full_match(trim(x, ' '), '[+-]?[0-9]+')))), checkin_docs AS (SELECT business_id, list_transform(string_split(date, ','), lambda x: trim(x, ' ')) AS pieces FROM checkin_feed WHERE date <> ''), checkin AS (SELECT business_id, CAST(strptime(p, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS checkin_date FROM checkin_docs, unnest(pieces) AS u(p) WHERE NOT list_bool_or(list_transform(pieces, lambda x: NOT (regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(x, '%Y-%m-%d %H:%M:%S') IS NOT NULL)))), baskets AS (SELECT DISTINCT c.business_id, trim(c.category, ' ') AS category, trim(b.city, ' ') AS city FROM business_category c JOIN business b USING (business_id) WHERE (b.city LIKE '%Dallas%' OR b.city LIKE '%Las Vegas%' OR b.city LIKE '%Phoenix%' OR b.city LIKE '%Denver%') AND c.business_id IN (SELECT business_id FROM business_category WHERE trim(category, ' ') = 'Restaurants')) SELECT 'tip.business_id' AS relationship, business_id AS value, count(*) AS rows FROM tip WHERE business_id IS NOT NULL AND business_id NOT IN (SELECT business_id FROM business WHERE business_id IS NOT NULL) GROUP BY business_id UNION ALL SELECT 'checkin.business_id', business_id, count(*) FROM checkin WHERE business_id IS NOT NULL AND business_id NOT IN (SELECT business_id FROM business WHERE business_id IS NOT NULL) GROUP BY business_id UNION ALL SELECT 'business_category.business_id', business_id, count(*) FROM business_category WHERE business_id IS NOT NULL AND business_id NOT IN (SELECT business_id FROM business WHERE business_id IS NOT NULL) GROUP BY business_id UNION ALL SELECT 'baskets.business_id', business_id, count(*) FROM baskets WHERE business_id IS NOT NULL AND business_id NOT IN (SELECT business_id FROM business WHERE business_id IS NOT NULL) GROUP BY business_id UNION ALL SELECT 'tip.user_id', user_id, count(*) FROM tip WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_table WHERE user_id IS NOT NULL) GROUP BY user_id UNION ALL SELECT 'user_friend.user_id', user_id, count(*) FROM user_friend WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_table WHERE user_id IS NOT NULL) GROUP BY user_id UNION ALL SELECT 'user_friend.friend', friend, count(*) FROM user_friend WHERE friend IS NOT NULL AND friend NOT IN (SELECT user_id FROM user_table WHERE user_id IS NOT NULL) GROUP BY friend UNION ALL SELECT 'user_elite.user_id', user_id, count(*) FROM user_elite WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_table WHERE user_id IS NOT NULL) GROUP BY user_id
