WITH RECURSIVE business AS (SELECT business_id, name, city, state, postal_code, latitude, longitude, stars, CAST(review_count AS INTEGER) AS review_count FROM biz_feed), business_category AS (SELECT business_id, p.category FROM biz_feed, unnest(string_split(categories, ',')) AS p(category) WHERE categories <> ''), baskets AS (SELECT DISTINCT c.business_id, trim(c.category, ' ') AS category, trim(b.city, ' ') AS city FROM business_category c JOIN business b USING (business_id) WHERE (b.city LIKE '%Dallas%' OR b.city LIKE '%Las Vegas%' OR b.city LIKE '%Phoenix%' OR b.city LIKE '%Denver%') AND c.business_id IN (SELECT business_id FROM business_category WHERE trim(category, ' ') = 'Restaurants')), segments(segment, min_support) AS (VALUES ('Dallas', 5), ('Las', 40), ('Phoenix', 40), ('Denver', 5)), seg_baskets AS (SELECT DISTINCT s.segment, b.business_id, b.category FROM baskets b JOIN segments s ON contains(b.city, s.segment)), subsets(segment, business_id, items) AS (SELECT segment, business_id, [category] FROM seg_baskets UNION ALL SELECT g.segment, g.business_id, list_append(g.items, sb.category) FROM subsets g JOIN seg_baskets sb ON sb.segment = g.segment AND sb.business_id = g.business_id AND sb.category > g.items[-1]), itemsets AS (SELECT u.segment, u.items, count(DISTINCT u.business_id) AS support_count FROM subsets u JOIN segments s USING (segment) GROUP BY u.segment, u.items, s.min_support HAVING count(DISTINCT u.business_id) >= s.min_support), counts AS (SELECT s.segment, count(DISTINCT sb.business_id) AS baskets FROM segments s LEFT JOIN seg_baskets sb USING (segment) GROUP BY s.segment), rules AS (SELECT i.segment, list_filter(i.items, lambda x: x <> y.item) AS antecedent, y.item AS consequent, i.support_count FROM itemsets i, unnest(i.items) AS y(item) WHERE len(i.items) >= 2) SELECT r.segment, r.antecedent, r.consequent, r.support_count, r.support_count / a.support_count AS confidence, (r.support_count * c.baskets) / (a.support_count * s1.support_count) AS lift FROM rules r JOIN itemsets a ON a.segment = r.segment AND a.items = r.antecedent JOIN itemsets s1 ON s1.segment = r.segment AND s1.items = [r.consequent] JOIN counts c ON c.segment = r.segment WHERE 5 * r.support_count > 3 * a.support_count AND r.support_count * c.baskets > a.support_count * s1.support_count
