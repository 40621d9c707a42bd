-- uses: mentions_since
SELECT symbol, name, exchange, CAST(sum(mention_count) AS BIGINT) AS submission_count,
       row_number() OVER (ORDER BY submission_count DESC, symbol, name, exchange) AS place
FROM mentions_since
GROUP BY symbol, name, exchange
