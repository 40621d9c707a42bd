-- uses: headline_scores
SELECT ticker, news_date, count(*) AS headline_count,
       sum(round(s.compound * 10000)) / (count(*) * 10000) AS compound,
       min(s.compound) AS lowest, max(s.compound) AS highest
FROM headlines JOIN headline_scores s USING (headline_id)
WHERE news_date IS NOT NULL
GROUP BY ALL
