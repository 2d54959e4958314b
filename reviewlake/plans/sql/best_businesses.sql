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
), categories AS (
    SELECT DISTINCT business_id, trim(c, ' ') AS category
    FROM biz_feed, unnest(string_split(categories, ',')) AS u(c) WHERE trim(c, ' ') <> ''
), placed AS (
    SELECT trim(city, ' ') AS city, category, business_id, name, actual_stars, actual_reviews,
           CAST(row_number() OVER (PARTITION BY trim(city, ' '), category
                                   ORDER BY actual_stars DESC, actual_reviews DESC, business_id) AS INTEGER) AS position
    FROM biz_feed JOIN rated USING (business_id) JOIN categories USING (business_id)
    WHERE actual_reviews >= 5 AND actual_stars IS NOT NULL
)
SELECT city, category, position, business_id, name, actual_stars, actual_reviews FROM placed WHERE position <= 10
