-- uses: mentions_per_day
WITH starts AS (
    SELECT symbol, run_date AS first_date FROM mentions_per_day
    EXCEPT
    SELECT symbol, run_date + 1 FROM mentions_per_day
)
SELECT m.symbol, first_date, max(run_date) AS last_date, CAST(count(*) AS INT) AS day_count,
       CAST(sum(m.mention_count) AS BIGINT) AS mention_count,
       first(run_date ORDER BY m.mention_count DESC, run_date) AS peak_date
FROM mentions_per_day m ASOF JOIN starts s ON m.symbol = s.symbol AND run_date >= first_date
GROUP BY ALL
