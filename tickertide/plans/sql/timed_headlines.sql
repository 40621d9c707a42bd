SELECT headline_id, ticker,
       timezone('UTC', try_strptime(news_date || ' ' || news_time, '%Y-%m-%d %I:%M%p')) AS published_at
FROM headlines
WHERE news_date IS NOT NULL AND regexp_full_match(news_time, '(0[1-9]|1[0-2]):[0-5][0-9](AM|PM)')
