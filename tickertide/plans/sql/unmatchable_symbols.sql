-- uses: community_posts, removal_words
WITH pieces AS (
    SELECT post_id, unnest(regexp_split_to_array(title, '[\t-\r\x85\pZ]')) AS piece
    FROM community_posts
), reasons AS (
    SELECT DISTINCT symbol, CASE
        WHEN NOT regexp_full_match(symbol, '[A-Z]+') THEN 'not_capitals'
        WHEN symbol IN (SELECT word FROM removal_words) THEN 'removal_word'
        WHEN length(symbol) = 1 THEN 'one_letter' END AS reason
    FROM assets
)
SELECT symbol, reason, count(DISTINCT post_id) AS tagged_posts
FROM reasons LEFT JOIN pieces ON piece = '$' || symbol
WHERE reason IS NOT NULL
GROUP BY ALL
