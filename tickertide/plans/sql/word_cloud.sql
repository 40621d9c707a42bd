-- uses: leaderboard
SELECT symbol, name, exchange, submission_count,
       1 + 7 * submission_count / max(submission_count) OVER () AS weight
FROM leaderboard
WHERE place <= 100 AND submission_count >= 1
