-- uses: posts
SELECT * FROM posts WHERE subreddit = 'wallstreetbets'
