-- uses: mentions_per_day
WITH weeks AS (
    SELECT CAST(date_trunc('week', run_date) AS DATE) AS week_start, symbol,
           CAST(sum(mention_count) AS BIGINT) AS mention_count
    FROM mentions_per_day
    GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY week_start ORDER BY mention_count DESC) AS place FROM weeks
)
SELECT this.*, past.place AS previous_place, past.place - this.place AS rise
FROM ranked this LEFT JOIN ranked past ON past.symbol = this.symbol AND past.week_start = this.week_start - 7
