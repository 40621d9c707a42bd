-- uses: mentions
SELECT post_id, symbol, post_date, mention_count FROM mentions
