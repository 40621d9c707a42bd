-- uses: mentions
SELECT post_date, title, list_sort(list(DISTINCT symbol)) AS symbols,
       count(DISTINCT nullif(author, '[deleted]')) AS author_count, count(DISTINCT post_id) AS post_count,
       CAST(sum(mention_count) AS BIGINT) AS mention_count,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM mentions
GROUP BY post_date, title
HAVING author_count >= 3
