-- uses: community_posts, mentions
WITH gaps AS (
    SELECT author, post_date,
           epoch_us(created_at) - lag(epoch_us(created_at)) OVER (PARTITION BY author ORDER BY created_at) AS gap
    FROM community_posts
    WHERE author IS NOT NULL
), pace AS (
    SELECT author, count(*) AS post_count, count(DISTINCT post_date) AS active_days,
           median(gap) / 1e6 AS median_gap_seconds
    FROM gaps
    GROUP BY author
), interests AS (
    SELECT author, sum(n) AS total, count(*) AS symbols, first(symbol ORDER BY n DESC, symbol) AS top_symbol
    FROM (SELECT author, symbol, sum(mention_count) AS n FROM mentions GROUP BY ALL)
    GROUP BY author
)
SELECT author, post_count, active_days, CAST(coalesce(total, 0) AS BIGINT) AS mention_count,
       coalesce(symbols, 0) AS symbol_count, top_symbol, median_gap_seconds
FROM pace LEFT JOIN interests USING (author)
