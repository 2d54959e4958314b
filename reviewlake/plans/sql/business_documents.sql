WITH business AS (SELECT business_id, name, city, state, postal_code, latitude, longitude, stars, CAST(review_count AS INTEGER) AS review_count FROM biz_feed), business_category AS (SELECT business_id, p.category FROM biz_feed, unnest(string_split(categories, ',')) AS p(category) WHERE categories <> ''), cats AS (SELECT business_id, list_sort(list(category)) AS categories FROM business_category GROUP BY business_id) SELECT b.*, c.categories FROM business b LEFT JOIN cats c USING (business_id)
