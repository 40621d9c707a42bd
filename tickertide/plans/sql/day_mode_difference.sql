-- uses: filed_mentions
SELECT symbol, run_date, CAST(sum(calendar) AS BIGINT) AS calendar_count,
       CAST(sum(boundary) AS BIGINT) AS boundary_count,
       CAST(sum(boundary - calendar) AS BIGINT) AS difference
FROM (
    SELECT symbol, post_date AS run_date, mention_count AS calendar, 0 AS boundary FROM filed_mentions
    UNION ALL
    SELECT symbol, run_date, 0, mention_count FROM filed_mentions WHERE run_date IS NOT NULL
)
GROUP BY ALL
HAVING difference <> 0
