-- uses: mentions_per_day
SELECT coalesce(symbol, ticker) AS symbol, coalesce(run_date, news_date) AS signal_date,
       coalesce(mention_count, 0) AS mention_count, compound
FROM mentions_per_day FULL JOIN sentiment_history ON symbol = ticker AND run_date = news_date
