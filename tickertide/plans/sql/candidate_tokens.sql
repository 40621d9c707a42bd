-- uses: tokenised_posts
SELECT post_id, tokens FROM tokenised_posts WHERE subreddit = 'wallstreetbets'
