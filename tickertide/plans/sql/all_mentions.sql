-- uses: token_occurrences
SELECT post_id, subreddit, author, title, created_at, retrieved_at, post_date,
       token AS symbol, count(*) AS mention_count
FROM token_occurrences
WHERE token IN (SELECT symbol FROM assets)
GROUP BY ALL
