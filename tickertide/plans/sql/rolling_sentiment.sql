SELECT ticker, news_date, CAST(count(*) FILTER (age <= 6) AS INT) AS days_with_news,
       avg(compound) FILTER (age <= 6) AS weekly_mean,
       sum(compound * pow(0.5, age / 7)) / sum(pow(0.5, age / 7)) AS faded_mean
FROM (
    SELECT today.ticker, today.news_date, today.news_date - past.news_date AS age, past.compound
    FROM sentiment_history today
    JOIN sentiment_history past ON past.ticker = today.ticker AND past.news_date <= today.news_date
)
GROUP BY ALL
