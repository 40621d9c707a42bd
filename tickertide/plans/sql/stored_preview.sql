WITH both_tables AS (
    SELECT 'mentions' AS table_name, symbol, run_date AS stored_date, name, exchange,
           CAST(mention_count AS DOUBLE) AS amount
    FROM mention_history
    UNION ALL
    SELECT 'sentiment', ticker, news_date, NULL, NULL, compound FROM sentiment_history
)
SELECT table_name,
       CAST(row_number() OVER (
           PARTITION BY table_name ORDER BY symbol, stored_date, name, exchange, amount
       ) AS INT) AS place,
       symbol, stored_date, name, exchange, amount, count(*) OVER (PARTITION BY table_name) AS row_count
FROM both_tables
QUALIFY place <= 5
