SELECT 'member_feed' AS feed, 'invalid time' AS reason, count(*) AS "rows" FROM member_feed WHERE member_since IS NOT NULL AND NOT (regexp_full_match(member_since, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(member_since, '%Y-%m-%d %H:%M:%S') IS NOT NULL) HAVING count(*) > 0
UNION ALL SELECT 'member_feed', 'invalid elite', count(*) FROM member_feed WHERE elite <> '' AND list_bool_or(list_transform(string_split(elite, ','), lambda x: NOT regexp_full_match(trim(x, ' '), '[+-]?[0-9]+'))) HAVING count(*) > 0
UNION ALL SELECT 'review_feed', 'invalid time', count(*) FROM review_feed WHERE date IS NULL OR NOT (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL) HAVING count(*) > 0
UNION ALL SELECT 'tip_feed', 'invalid time', count(*) FROM tip_feed WHERE date IS NULL OR NOT (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL) HAVING count(*) > 0
UNION ALL SELECT 'checkin_feed', 'invalid time', count(*) FROM checkin_feed WHERE date <> '' AND list_bool_or(list_transform(string_split(date, ','), lambda x: NOT (regexp_full_match(trim(x, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(trim(x, ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL))) HAVING count(*) > 0
