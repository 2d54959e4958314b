WITH business_category AS (SELECT business_id, p.category FROM biz_feed, unnest(string_split(categories, ',')) AS p(category) WHERE categories <> '') SELECT business_id, trim(category, ' ') AS category FROM business_category
