SELECT symbol, mention_count, run_date, name, exchange
FROM mention_history
WHERE run_date >= DATE '2021-07-23'
