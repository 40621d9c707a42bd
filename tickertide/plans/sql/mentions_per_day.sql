SELECT symbol, run_date, max(mention_count) AS mention_count FROM mention_history GROUP BY ALL
