-- uses: mentions, headline_scores, timed_headlines
WITH events AS (
    SELECT symbol, greatest(created_at, retrieved_at) AS known_at, mention_count,
           nullif(author, '[deleted]') AS author, NULL AS compound
    FROM mentions
    UNION ALL
    SELECT h.ticker, coalesce(published_at, timezone('UTC', CAST(news_date + 1 AS TIMESTAMP))),
           0, NULL, compound
    FROM headlines h JOIN headline_scores USING (headline_id) LEFT JOIN timed_headlines USING (headline_id)
    WHERE news_date IS NOT NULL
), closes AS (
    SELECT known_at, min(day) AS trading_day
    FROM (SELECT known_at, CAST(timezone('UTC', known_at) AS DATE) + CAST(unnest(range(-1, 5)) AS INT) AS day
          FROM (SELECT DISTINCT known_at FROM events))
    WHERE isodow(day) <= 5 AND timezone('America/New_York', day + TIME '16:00') > known_at
    GROUP BY known_at
), days AS (
    SELECT symbol, trading_day, CAST(sum(mention_count) AS BIGINT) AS mention_count,
           count(DISTINCT author) AS author_count, count(compound) AS headline_count,
           sum(round(events.compound * 10000)) / (count(events.compound) * 10000) AS compound
    FROM events JOIN closes USING (known_at)
    GROUP BY symbol, trading_day
)
SELECT * EXCLUDE (compound),
       CAST(coalesce(sum(mention_count) OVER (
           PARTITION BY symbol ORDER BY trading_day
           RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
       ), 0) AS BIGINT) AS prior_mentions,
       compound
FROM days
