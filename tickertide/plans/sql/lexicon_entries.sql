SELECT token, arg_max(valence, line_no) AS valence, count(*) AS line_count
FROM lexicon
WHERE valence IS NOT NULL
GROUP BY token
