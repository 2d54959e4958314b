WITH review AS (
    SELECT DISTINCT review_id, business_id, user_id, stars, useful, funny, cool, text, date FROM review_feed
    WHERE stars IS NOT NULL AND text IS NOT NULL
      AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), words AS (
    SELECT stars, unnest(list_distinct(list_transform(regexp_extract_all(text, '\p{L}+'), lambda w: lower(w)))) AS word FROM review
)
SELECT word, count(*) AS reviews, avg(stars) AS avg_stars FROM words GROUP BY word
