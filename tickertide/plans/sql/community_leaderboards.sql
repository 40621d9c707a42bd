-- uses: all_mentions
SELECT subreddit,
       CAST(row_number() OVER (PARTITION BY subreddit ORDER BY n DESC, symbol) AS INT) AS place,
       symbol, CAST(n AS BIGINT) AS mention_count, n / sum(n) OVER (PARTITION BY subreddit) AS share
FROM (SELECT subreddit, symbol, sum(mention_count) AS n FROM all_mentions GROUP BY ALL)
WHERE subreddit IS NOT NULL
QUALIFY place <= 10
