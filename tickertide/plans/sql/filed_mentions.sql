-- uses: community_posts, mentions
-- Read newest first, a post goes into the bucket that the next change of day closes.
WITH changes AS (
    SELECT post_id, created_at,
           CASE WHEN lag(post_date) OVER (ORDER BY created_at DESC, post_id DESC) <> post_date
                THEN post_date + 1 END AS closes
    FROM community_posts
    WHERE created_at > TIMESTAMPTZ '2021-09-01 00:00:00+00'
), filed AS (
    SELECT post_id, max(closes) OVER (ORDER BY created_at, post_id) AS run_date FROM changes
)
SELECT symbol, post_date, run_date, mention_count FROM mentions JOIN filed USING (post_id)
