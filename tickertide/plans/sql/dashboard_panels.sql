-- uses: leaderboard, word_cloud, symbol_choices, mentions_since, sentiment_series
SELECT 'leaderboard' AS panel, symbol, name, exchange, CAST(NULL AS DATE) AS point_date,
       CAST(submission_count AS DOUBLE) AS amount
FROM leaderboard
UNION ALL
SELECT 'word_cloud', symbol, name, exchange, NULL, weight FROM word_cloud
UNION ALL
SELECT 'symbol_choices', symbol, NULL, NULL, NULL, NULL FROM symbol_choices
UNION ALL
SELECT 'mention_series', symbol, NULL, NULL, run_date, mention_count FROM mentions_since WHERE symbol = 'AMC'
UNION ALL
SELECT 'sentiment_series', 'AMC', NULL, NULL, news_date, compound FROM sentiment_series
