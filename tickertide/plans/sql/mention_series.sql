-- uses: mentions_since
SELECT timezone('UTC', CAST(run_date AS TIMESTAMP)) AS run_at,
       CAST(mention_count AS DOUBLE) AS mention_count
FROM mentions_since
WHERE symbol = 'AMC'
