-- uses: token_occurrences
SELECT token, count(*) AS occurrences, count(DISTINCT post_id) AS post_count,
       min(post_date) AS first_date, max(post_date) AS last_date
FROM token_occurrences
WHERE subreddit = 'wallstreetbets' AND token NOT IN (SELECT symbol FROM assets)
GROUP BY token
