WITH business AS (SELECT business_id, name, city, state, postal_code, latitude, longitude, stars, CAST(review_count AS INTEGER) AS review_count FROM biz_feed), checkin_docs AS (SELECT business_id, list_transform(string_split(date, ','), lambda x: trim(x, ' ')) AS pieces FROM checkin_feed WHERE date <> ''), checkin AS (SELECT business_id, CAST(strptime(p, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS checkin_date FROM checkin_docs, unnest(pieces) AS u(p) WHERE NOT list_bool_or(list_transform(pieces, lambda x: NOT (regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(x, '%Y-%m-%d %H:%M:%S') IS NOT NULL)))) , labelled AS (SELECT business_id, CASE WHEN month(checkin_date) = 2 AND day(checkin_date) = 14 THEN '14th February' WHEN month(checkin_date) = 7 AND day(checkin_date) = 4 THEN '4th July' WHEN month(checkin_date) = 12 AND day(checkin_date) = 31 THEN '31st December' END AS holiday FROM checkin WHERE year(checkin_date) BETWEEN 2016 AND 2018), counted AS (SELECT business_id, holiday, count(*) AS checkins FROM labelled WHERE holiday IS NOT NULL GROUP BY ALL) SELECT b.name, b.state, c.checkins, c.holiday FROM counted c JOIN business b USING (business_id) ORDER BY checkins DESC
