-- uses: community_posts
SELECT post_id, url, author, title, subreddit,
       CAST(floor(epoch(created_at)) AS BIGINT) AS created_utc, post_date, '2021-09-01' AS scan_date
FROM community_posts
WHERE created_at > TIMESTAMPTZ '2021-09-01 00:00:00+00'
