SELECT news_date, compound FROM sentiment_history WHERE ticker = 'AMC'
