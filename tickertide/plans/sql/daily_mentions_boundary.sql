-- uses: filed_mentions, listings
SELECT symbol, CAST(sum(mention_count) AS BIGINT) AS mention_count, run_date, name, exchange
FROM filed_mentions JOIN listings USING (symbol)
WHERE run_date IS NOT NULL
GROUP BY ALL
