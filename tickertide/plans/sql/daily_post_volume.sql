-- uses: community_posts, mentions
SELECT day AS post_date,
       (SELECT count(*) FROM submissions
        WHERE subreddit = 'wallstreetbets' AND CAST(timezone('UTC', created_at) AS DATE) = day
       ) AS row_count,
       (SELECT count(*) FROM community_posts p WHERE p.post_date = day) AS post_count,
       (SELECT count(DISTINCT post_id) FROM mentions m WHERE m.post_date = day) AS mentioning_posts,
       (SELECT CAST(coalesce(sum(m.mention_count), 0) AS BIGINT) FROM mentions m
        WHERE m.post_date = day) AS mention_count
FROM (
    SELECT CAST(unnest(generate_series(min(post_date), max(post_date), INTERVAL 1 DAY)) AS DATE) AS day
    FROM community_posts
)
