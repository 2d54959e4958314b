SELECT user_id, list_transform(string_split(elite, ','), lambda x: CAST(trim(x, ' ') AS INTEGER)) AS elite FROM member_feed WHERE elite <> '' AND NOT list_bool_or(list_transform(string_split(elite, ','), lambda x: NOT regexp_full_match(trim(x, ' '), '[+-]?[0-9]+')))
