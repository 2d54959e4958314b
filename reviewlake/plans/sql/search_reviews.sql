WITH review AS (
    SELECT review_id, text, business_id FROM review_feed
    WHERE text IS NOT NULL AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY date DESC, text DESC, business_id DESC NULLS LAST) = 1
), split AS (
    SELECT review_id, business_id, list_transform(regexp_extract_all(text, '\p{L}+'), lambda w: lower(w)) AS words FROM review
), totals AS (
    SELECT count(*) AS n, avg(len(words)) AS mean_length FROM split
), counted AS (
    SELECT review_id, business_id, len(words) AS length, word, count(*) AS times
    FROM (SELECT *, unnest(words) AS word FROM split) GROUP BY ALL
), asked AS (
    SELECT DISTINCT query, unnest(string_split(query, ' ')) AS word
    FROM (VALUES ('pizza'), ('great coffee'), ('friendly staff'), ('crème brûlée')) AS q(query)
), holders AS (
    SELECT word, count(*) AS holders FROM counted GROUP BY word
), scored AS (
    SELECT query, review_id, business_id, sum(ln(1 + (n - holders + 0.5) / (holders + 0.5)) * 2.2 * times
                                              / (times + 0.3 + 0.9 * length / mean_length)) AS score
    FROM asked JOIN counted USING (word) JOIN holders USING (word) CROSS JOIN totals GROUP BY query, review_id, business_id
), placed AS (
    SELECT query, CAST(row_number() OVER (PARTITION BY query ORDER BY round(score, 6) DESC, review_id) AS INTEGER) AS position,
           review_id, business_id, score FROM scored
)
SELECT * FROM placed WHERE position <= 10
