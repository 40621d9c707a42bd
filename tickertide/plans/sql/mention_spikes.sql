-- uses: mentions_per_day
SELECT symbol, run_date, mention_count, earlier / 28 AS baseline, mention_count / nullif(baseline, 0) AS ratio
FROM (
    SELECT *, (
        SELECT coalesce(sum(past.mention_count), 0) FROM mentions_per_day past
        WHERE past.symbol = today.symbol AND today.run_date - past.run_date BETWEEN 1 AND 28
    ) AS earlier
    FROM mentions_per_day today
)
WHERE run_date >= (SELECT min(run_date) + 28 FROM mention_history)
  AND mention_count >= 10 AND mention_count * 28 >= 3 * earlier
