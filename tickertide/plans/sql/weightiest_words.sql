-- uses: headline_tokens, lexicon_entries
WITH weights AS (
    SELECT ticker, token, count(*) AS occurrences, round(count(*) * valence, 6) AS contribution
    FROM headlines JOIN headline_tokens USING (headline_id) JOIN lexicon_entries USING (token)
    WHERE valence <> 0
    GROUP BY ticker, token, valence
)
SELECT ticker,
       CAST(row_number() OVER (PARTITION BY ticker ORDER BY abs(contribution) DESC, token) AS INT) AS place,
       token, occurrences, contribution
FROM weights
QUALIFY place <= 5
