-- uses: mentions
WITH shares AS (
    SELECT symbol, author, sum(mention_count) AS n, n / sum(n) OVER (PARTITION BY symbol) AS share
    FROM mentions
    WHERE author <> '[deleted]'
    GROUP BY symbol, author
)
SELECT symbol, CAST(sum(n) AS BIGINT) AS mention_count, count(*) AS author_count,
       first(author ORDER BY n DESC, author) AS top_author, max(share) AS top_share,
       sum(share * share) AS concentration
FROM shares
GROUP BY symbol
