-- uses: all_mentions
SELECT * FROM all_mentions WHERE subreddit = 'wallstreetbets'
