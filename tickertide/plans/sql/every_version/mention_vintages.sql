-- uses: posts, token_occurrences
-- Everything is counted again for the end of each day on which a version arrived.
WITH days AS (
    SELECT DISTINCT arrival_date AS known_on FROM posts
), known AS (
    SELECT known_on, post_id, line_id FROM days JOIN posts ON arrival_date <= known_on
    QUALIFY row_number() OVER (
        PARTITION BY known_on, post_id ORDER BY landed_at DESC NULLS LAST, line_id DESC) = 1
), counts AS (
    SELECT token AS symbol, post_date AS run_date, known_on, count(*) AS counted
    FROM known k
    JOIN token_occurrences t ON k.post_id = t.post_id AND k.line_id IS NOT DISTINCT FROM t.line_id
    WHERE subreddit = 'wallstreetbets' AND token IN (SELECT symbol FROM assets)
    GROUP BY ALL
), figures AS (
    SELECT symbol, run_date, min(known_on) AS first_known FROM counts GROUP BY ALL
), series AS (
    SELECT symbol, run_date, known_on, coalesce(counted, 0) AS mention_count
    FROM figures JOIN days ON known_on >= first_known
    LEFT JOIN counts USING (symbol, run_date, known_on)
)
SELECT *, mention_count - lag(mention_count, 1, 0) OVER (
    PARTITION BY symbol, run_date ORDER BY known_on) AS revision
FROM series
QUALIFY revision <> 0
