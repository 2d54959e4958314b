WITH elite_lists AS (SELECT user_id, string_split(elite, ',') AS pieces FROM member_feed WHERE elite <> ''), user_elite AS (SELECT user_id, CAST(trim(p, ' ') AS INTEGER) AS elite FROM elite_lists, unnest(pieces) AS u(p) WHERE NOT list_bool_or(list_transform(pieces, lambda x: NOT regexp_full_match(trim(x, ' '), '[+-]?[0-9]+')))) SELECT user_id, min(elite) AS first_elite FROM user_elite GROUP BY user_id
