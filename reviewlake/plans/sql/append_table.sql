WITH tip AS (SELECT business_id, user_id, text AS tip_text, CAST(strptime(date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS tip_date, CAST(compliment_count AS INTEGER) AS compliment_count FROM tip_feed WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL) SELECT * FROM tip
