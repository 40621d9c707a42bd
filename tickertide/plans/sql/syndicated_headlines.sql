SELECT news_date, trim(regexp_replace(lower(headline), '[\t-\r\x85\pZ]+', ' ', 'g')) AS story,
       list_sort(list(DISTINCT ticker)) AS tickers, count(*) AS headline_count
FROM headlines
WHERE news_date IS NOT NULL AND story <> ''
GROUP BY ALL
HAVING count(DISTINCT ticker) >= 2
