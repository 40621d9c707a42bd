SELECT DISTINCT symbol AS ticker, 'https://quotes.example.com/quote?t=' || symbol AS url
FROM mention_history
