-- uses: mentions_per_day
SELECT symbol, run_date, mention_count, news_date, compound, CAST(run_date - news_date AS INT) AS age_days
FROM mentions_per_day ASOF LEFT JOIN sentiment_history ON symbol = ticker AND run_date >= news_date
