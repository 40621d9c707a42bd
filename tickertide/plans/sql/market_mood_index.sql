-- uses: mentions_per_day
SELECT run_date, CAST(sum(m.mention_count) AS BIGINT) AS mention_count,
       CAST(coalesce(sum(m.mention_count) FILTER (ticker IS NOT NULL), 0) AS BIGINT) AS covered_mentions,
       sum(m.mention_count * compound) / covered_mentions AS mood
FROM mentions_per_day m LEFT JOIN sentiment_history ON symbol = ticker AND run_date = news_date
GROUP BY run_date
