WITH review AS (
    SELECT review_id, business_id, user_id, stars, CAST(strptime(date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS review_date
    FROM review_feed
    WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), newest AS (
    SELECT business_id, review_id, max(review_date) AS last,
           arg_max(stars, (review_date, stars)) FILTER (stars IS NOT NULL) AS stars
    FROM review WHERE business_id IS NOT NULL GROUP BY business_id, review_id
), rated AS (
    SELECT business_id, count(*) AS actual_reviews, avg(stars) AS actual_stars, max(last) AS last_review
    FROM newest GROUP BY business_id
), reviewers AS (
    SELECT business_id, count(DISTINCT user_id) AS reviewers FROM review GROUP BY business_id
), tip AS (
    SELECT DISTINCT business_id, user_id, text, compliment_count, CAST(strptime(date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS tip_date
    FROM tip_feed
    WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), tips AS (
    SELECT business_id, count(*) AS tips, max(tip_date) AS last_tip FROM tip GROUP BY business_id
), checkin_lists AS (
    SELECT business_id, list_transform(string_split(date, ','), lambda x: try_strptime(trim(x, ' '), '%Y-%m-%d %H:%M:%S')) AS times
    FROM checkin_feed WHERE date <> ''
), checkins AS (
    SELECT business_id, count(*) AS checkins, CAST(max(t) AS TIMESTAMP) AS last_checkin
    FROM checkin_lists, unnest(times) AS u(t)
    WHERE len(list_filter(times, lambda x: x IS NULL)) = 0 GROUP BY business_id
)
SELECT business_id, name, city, CAST(review_count AS INTEGER) AS declared_reviews, coalesce(actual_reviews, 0) AS actual_reviews,
       b.stars AS declared_stars, actual_stars, coalesce(reviewers, 0) AS reviewers, coalesce(tips, 0) AS tips,
       coalesce(checkins, 0) AS checkins, greatest(last_review, last_tip, last_checkin) AS last_activity
FROM biz_feed b LEFT JOIN rated USING (business_id) LEFT JOIN reviewers USING (business_id)
LEFT JOIN tips USING (business_id) LEFT JOIN checkins USING (business_id)
