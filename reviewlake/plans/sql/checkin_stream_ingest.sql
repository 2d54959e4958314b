WITH checkin_docs AS (SELECT business_id, list_transform(string_split(date, ','), lambda x: trim(x, ' ')) AS pieces FROM checkin_feed WHERE date <> ''), checkin AS (SELECT business_id, CAST(strptime(p, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS checkin_date FROM checkin_docs, unnest(pieces) AS u(p) WHERE NOT list_bool_or(list_transform(pieces, lambda x: NOT (regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(x, '%Y-%m-%d %H:%M:%S') IS NOT NULL)))) SELECT * FROM checkin
