-- uses: community_posts, mentions
SELECT symbol, CAST(sum(mentioned) AS BIGINT) AS mention_count,
       CAST(sum(whole) AS BIGINT) AS word_count, CAST(sum(tagged) AS BIGINT) AS cashtag_count
FROM (
    SELECT symbol, mention_count AS mentioned, 0 AS whole, 0 AS tagged FROM mentions
    UNION ALL
    SELECT unnest(regexp_extract_all(title, '[\pL\pN_]+')), 0, 1, 0 FROM community_posts
    UNION ALL
    SELECT unnest(regexp_extract_all(title, '\$([\pL\pN_]+)', 1)), 0, 0, 1 FROM community_posts
)
WHERE symbol IN (SELECT symbol FROM assets)
GROUP BY symbol
