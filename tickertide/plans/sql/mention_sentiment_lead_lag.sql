-- uses: mentions_per_day
SELECT symbol, CAST(news_date - run_date AS INT) AS lag_days, count(*) AS pair_count,
       CASE WHEN count(DISTINCT mention_count) > 1 AND count(DISTINCT compound) > 1
            THEN corr(mention_count, compound) END AS correlation
FROM mentions_per_day JOIN sentiment_history ON symbol = ticker AND abs(news_date - run_date) <= 3
GROUP BY ALL
HAVING pair_count >= 10
