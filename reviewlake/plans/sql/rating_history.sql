WITH review AS (
    SELECT review_id, business_id, stars, CAST(strptime(date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS review_date
    FROM review_feed JOIN (SELECT business_id FROM biz_feed) USING (business_id)
    WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), months AS (
    SELECT DISTINCT business_id, CAST(date_trunc('month', review_date) AS DATE) AS month FROM review
), seen AS (
    SELECT business_id, month, review_id, arg_max(stars, (review_date, stars)) FILTER (stars IS NOT NULL) AS stars
    FROM months JOIN review USING (business_id)
    WHERE review_date < month + INTERVAL 1 MONTH
    GROUP BY business_id, month, review_id
)
SELECT business_id, month, count(*) AS reviews, avg(stars) AS avg_stars FROM seen GROUP BY business_id, month
