-- uses: mentions
WITH sized AS (SELECT post_id, symbol, count(*) OVER (PARTITION BY symbol) AS n FROM mentions)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_posts,
       a.n AS posts_a, b.n AS posts_b, count(*) / (a.n + b.n - count(*)) AS overlap
FROM sized a JOIN sized b ON a.post_id = b.post_id AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol, a.n, b.n
