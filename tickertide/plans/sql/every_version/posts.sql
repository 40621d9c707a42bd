-- uses: decoded_lines
SELECT *, CAST(timezone('UTC', created_at) AS DATE) AS post_date,
       CAST(timezone('UTC', retrieved_at) AS DATE) AS arrival_date
FROM (
    SELECT DISTINCT * FROM submissions
    UNION ALL BY NAME
    SELECT post_id, to_timestamp(created_utc) AS created_at, body ->> 'subreddit' AS subreddit,
           body ->> 'title' AS title, body ->> 'author' AS author, body ->> 'url' AS url,
           landed_at AS retrieved_at, landed_at, line_id
    FROM decoded_lines WHERE reason IS NULL
)
