-- uses: token_values
WITH sums AS (
    SELECT headline_id, ticker,
           len(regexp_extract_all(coalesce(headline, ''), '!')) AS exclamations,
           len(regexp_extract_all(coalesce(headline, ''), '\?')) AS questions,
           coalesce(sum(v), 0) AS total, coalesce(sum(v + 1) FILTER (v > 0), 0) AS p,
           coalesce(sum(1 - v) FILTER (v < 0), 0) AS n, count(*) FILTER (v = 0) AS z
    FROM headlines LEFT JOIN token_values USING (headline_id)
    GROUP BY ALL
), gained AS (
    SELECT headline_id, ticker, z,
           least(exclamations, 4) * 0.292e0
               + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN questions * 0.18 ELSE 0 END AS gain,
           CASE WHEN abs(total) > 1e-9 THEN total + sign(total) * gain ELSE 0 END AS s,
           p + CASE WHEN p - n > 1e-9 THEN gain ELSE 0 END AS positive,
           n + CASE WHEN n - p > 1e-9 THEN gain ELSE 0 END AS negative,
           greatest(positive + negative + z, 1) AS whole
    FROM sums
)
SELECT headline_id, ticker, negative / whole AS neg, z / whole AS neu, positive / whole AS pos,
       round(s / sqrt(s * s + 15), 4) AS compound
FROM gained
