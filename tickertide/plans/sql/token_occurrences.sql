-- uses: tokenised_posts
SELECT * EXCLUDE (clean_title, tokens), unnest(tokens) AS token FROM tokenised_posts
