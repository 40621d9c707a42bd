SELECT symbol, name, exchange,
       CASE WHEN symbol IN (SELECT symbol FROM assets) THEN 'changed' ELSE 'delisted' END AS drift,
       min(run_date) AS first_date, max(run_date) AS last_date,
       CAST(sum(mention_count) AS BIGINT) AS submission_count
FROM mention_history m
WHERE NOT EXISTS (
    SELECT 1 FROM assets a
    WHERE a.symbol = m.symbol
      AND a.name IS NOT DISTINCT FROM m.name AND a.exchange IS NOT DISTINCT FROM m.exchange
)
GROUP BY symbol, name, exchange
