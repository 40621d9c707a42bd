SELECT ['month', 'exchange', NULL, 'total'][grouping(exchange, month_start) + 1] AS grain,
       exchange, month_start, CAST(sum(mention_count) AS BIGINT) AS submission_count,
       count(DISTINCT symbol) AS symbol_count,
       sum(mention_count) / (SELECT sum(mention_count) FROM mention_history) AS share
FROM (SELECT *, CAST(date_trunc('month', run_date) AS DATE) AS month_start FROM mention_history)
GROUP BY ROLLUP (exchange, month_start)
