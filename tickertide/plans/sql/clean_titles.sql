-- uses: cleaned_posts
SELECT post_id, clean_title FROM cleaned_posts WHERE subreddit = 'wallstreetbets'
