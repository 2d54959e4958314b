WITH business AS (SELECT business_id, name, city, state, postal_code, latitude, longitude, stars, CAST(review_count AS INTEGER) AS review_count FROM biz_feed), business_category AS (SELECT business_id, p.category FROM biz_feed, unnest(string_split(categories, ',')) AS p(category) WHERE categories <> ''), baskets AS (SELECT DISTINCT c.business_id, trim(c.category, ' ') AS category, trim(b.city, ' ') AS city FROM business_category c JOIN business b USING (business_id) WHERE (b.city LIKE '%Dallas%' OR b.city LIKE '%Las Vegas%' OR b.city LIKE '%Phoenix%' OR b.city LIKE '%Denver%') AND c.business_id IN (SELECT business_id FROM business_category WHERE trim(category, ' ') = 'Restaurants')) SELECT * FROM baskets
