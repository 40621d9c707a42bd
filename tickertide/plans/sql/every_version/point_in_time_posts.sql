-- uses: posts
SELECT post_id, created_at, subreddit, title, author, url,
       min(posts.retrieved_at) OVER (PARTITION BY post_id) AS retrieved_at, line_id
FROM posts
WHERE arrival_date <= DATE '2021-10-02'
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY landed_at DESC NULLS LAST, line_id DESC) = 1
