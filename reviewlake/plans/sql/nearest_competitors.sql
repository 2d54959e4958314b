WITH placed AS (
    SELECT business_id, radians(latitude) AS lat, radians(longitude) AS lon
    FROM biz_feed
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
), categories AS (
    SELECT DISTINCT business_id, trim(c, ' ') AS category
    FROM biz_feed, unnest(string_split(categories, ',')) AS u(c) WHERE trim(c, ' ') <> ''
), pairs AS (
    SELECT DISTINCT a.business_id, b.business_id AS competitor_id
    FROM categories a JOIN categories b ON a.category = b.category AND a.business_id <> b.business_id
), apart AS (
    SELECT p.business_id, p.competitor_id, CAST(round(2 * 6371000 * asin(sqrt(least(1.0,
               sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2)))) AS BIGINT) AS distance_m
    FROM pairs p JOIN placed a ON a.business_id = p.business_id JOIN placed b ON b.business_id = p.competitor_id
), ordered AS (
    SELECT business_id, CAST(row_number() OVER (PARTITION BY business_id ORDER BY distance_m, competitor_id) AS INTEGER) AS position,
           competitor_id, distance_m
    FROM apart
)
SELECT business_id, position, competitor_id, distance_m FROM ordered WHERE position <= 10
