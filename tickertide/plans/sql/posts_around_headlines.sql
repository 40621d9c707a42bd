-- uses: timed_headlines, mentions
SELECT headline_id, ticker, published_at,
       count(*) FILTER (created_at < published_at) AS posts_before,
       count(*) FILTER (created_at >= published_at) AS posts_after
FROM timed_headlines LEFT JOIN mentions
  ON symbol = ticker
 AND epoch(created_at) >= epoch(published_at) - 3600 AND epoch(created_at) < epoch(published_at) + 3600
GROUP BY ALL
