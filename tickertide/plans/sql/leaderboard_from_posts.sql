-- uses: mentions, listings
SELECT symbol, name, exchange, CAST(sum(mention_count) AS BIGINT) AS submission_count,
       row_number() OVER (ORDER BY submission_count DESC, symbol, name, exchange) AS place
FROM mentions JOIN listings USING (symbol)
WHERE post_date >= DATE '2021-07-23'
GROUP BY symbol, name, exchange
