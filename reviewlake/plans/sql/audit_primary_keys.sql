WITH business AS (SELECT business_id, name, city, state, postal_code, latitude, longitude, stars, CAST(review_count AS INTEGER) AS review_count FROM biz_feed), user_table AS (SELECT user_id, name, CAST(review_count AS INTEGER) AS review_count, CAST(strptime(member_since, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS member_since, CAST(useful AS INTEGER) AS useful, CAST(funny AS INTEGER) AS funny, CAST(cool AS INTEGER) AS cool, CAST(fans AS INTEGER) AS fans, average_stars FROM member_feed WHERE member_since IS NULL OR (regexp_full_match(member_since, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(member_since, '%Y-%m-%d %H:%M:%S') IS NOT NULL)), tip AS (SELECT business_id, user_id, text AS tip_text, CAST(strptime(date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS tip_date, CAST(compliment_count AS INTEGER) AS compliment_count FROM tip_feed WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL), user_friend AS (SELECT user_id, p.friend FROM member_feed, unnest(string_split(friends, ',')) AS p(friend) WHERE friends <> ''), elite_lists AS (SELECT user_id, string_split(elite, ',') AS pieces FROM member_feed WHERE elite <> ''), user_elite AS (SELECT user_id, CAST(trim(p, ' ') AS INTEGER) AS elite FROM elite_lists, unnest(pieces) AS u(p) WHERE NOT list_bool_or(list_transform(pieces, lambda x: NOT regexp_full_match(trim(x, ' '), '[+-]?[0-9]+')))), checkin_docs AS (SELECT business_id, list_transform(string_split(date, ','), lambda x: trim(x, ' ')) AS pieces FROM checkin_feed WHERE date <> ''), checkin AS (SELECT business_id, CAST(strptime(p, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS checkin_date FROM checkin_docs, unnest(pieces) AS u(p) WHERE NOT list_bool_or(list_transform(pieces, lambda x: NOT (regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(x, '%Y-%m-%d %H:%M:%S') IS NOT NULL)))) SELECT 'business' AS table_name, [business_id] AS key_value, count(*) AS rows FROM business GROUP BY business_id HAVING count(*) > 1 OR business_id IS NULL UNION ALL SELECT 'user_table', [user_id], count(*) FROM user_table GROUP BY user_id HAVING count(*) > 1 OR user_id IS NULL UNION ALL SELECT 'tip', [tip_text, CAST(tip_date AS VARCHAR)], count(*) FROM tip GROUP BY tip_text, tip_date HAVING count(*) > 1 OR tip_text IS NULL OR tip_date IS NULL UNION ALL SELECT 'user_friend', [user_id, friend], count(*) FROM user_friend GROUP BY user_id, friend HAVING count(*) > 1 OR user_id IS NULL OR friend IS NULL UNION ALL SELECT 'user_elite', [user_id, CAST(elite AS VARCHAR)], count(*) FROM user_elite GROUP BY user_id, elite HAVING count(*) > 1 OR user_id IS NULL OR elite IS NULL UNION ALL SELECT 'checkin', [business_id, CAST(checkin_date AS VARCHAR)], count(*) FROM checkin GROUP BY business_id, checkin_date HAVING count(*) > 1 OR business_id IS NULL OR checkin_date IS NULL
