-- uses: leaderboard
SELECT row_number() OVER (ORDER BY name, symbol, exchange) AS place,
       symbol, name, exchange, submission_count, count(*) OVER () AS match_count
FROM leaderboard
WHERE symbol ILIKE '%or%' OR name ILIKE '%or%' OR exchange ILIKE '%or%'
ORDER BY 1
LIMIT 10 OFFSET 5
