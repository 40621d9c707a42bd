-- uses: mentions, symbol_co_mentions
WITH RECURSIVE links AS (
    SELECT unnest([symbol_a, symbol_b]) AS source, unnest([symbol_b, symbol_a]) AS target
    FROM symbol_co_mentions
    WHERE shared_posts >= 2 AND 20 * shared_posts >= posts_a + posts_b - shared_posts
), reach AS (
    SELECT DISTINCT symbol, symbol AS other FROM mentions
    UNION
    SELECT symbol, target FROM reach JOIN links ON source = other
)
SELECT symbol, min(other) AS cluster_symbol, count(*) AS cluster_size FROM reach GROUP BY symbol
