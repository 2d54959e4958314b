WITH business AS (SELECT business_id, name, city, state, postal_code, latitude, longitude, stars, CAST(review_count AS INTEGER) AS review_count FROM biz_feed), business_category AS (SELECT business_id, p.category FROM biz_feed, unnest(string_split(categories, ',')) AS p(category) WHERE categories <> '') SELECT c.category, b.state, avg(b.stars) AS avg_stars FROM business_category c JOIN business b USING (business_id) WHERE b.review_count > 500 GROUP BY ALL ORDER BY avg_stars DESC NULLS FIRST
