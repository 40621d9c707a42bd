SELECT DISTINCT *, CAST(timezone('UTC', created_at) AS DATE) AS post_date
FROM submissions
