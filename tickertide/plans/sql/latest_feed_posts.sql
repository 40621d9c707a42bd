-- uses: decoded_lines
SELECT post_id, to_timestamp(created_utc) AS created_at, body ->> 'subreddit' AS subreddit,
       body ->> 'title' AS title, body ->> 'author' AS author, body ->> 'url' AS url, line_id
FROM decoded_lines
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY landed_at DESC, line_id DESC) = 1
