-- uses: mentions_since
SELECT DISTINCT symbol, symbol = 'AMC' AS is_default FROM mentions_since
