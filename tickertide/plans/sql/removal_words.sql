-- uses: word_entries
SELECT DISTINCT word FROM word_entries WHERE word <> ''
