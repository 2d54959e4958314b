WITH business_category AS (SELECT business_id, p.category FROM biz_feed, unnest(string_split(categories, ',')) AS p(category) WHERE categories <> '') SELECT * FROM business_category WHERE business_id IN (SELECT business_id FROM business_category WHERE trim(category, ' ') = 'Restaurants')
