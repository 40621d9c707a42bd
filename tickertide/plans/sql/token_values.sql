-- uses: headline_tokens, lexicon_entries
WITH context AS (
    SELECT headline_id, place, coalesce(valence, 0) AS v,
           written = upper(written) AND written <> token AS is_capitals,
           NOT bool_and(is_capitals) OVER whole AS is_mixed,
           min(place) FILTER (token = 'but') OVER whole AS but_place,
           lag(kind, 1) OVER so_far AS k1, lag(kind, 2) OVER so_far AS k2, lag(kind, 3) OVER so_far AS k3
    FROM headline_tokens
    LEFT JOIN lexicon_entries USING (token)
    LEFT JOIN modifier_words ON word = token
    WINDOW whole AS (PARTITION BY headline_id), so_far AS (PARTITION BY headline_id ORDER BY place)
), capitals AS (
    SELECT * REPLACE (v + CASE WHEN is_capitals AND is_mixed THEN sign(v) * 0.733e0 ELSE 0 END AS v)
    FROM context
), one_back AS (
    SELECT * REPLACE (CASE k1 WHEN 'booster' THEN v + sign(v) * 0.293e0
        WHEN 'dampener' THEN v - sign(v) * 0.293e0 WHEN 'negator' THEN v * -0.74 ELSE v END AS v)
    FROM capitals
), two_back AS (
    SELECT * REPLACE (CASE k2 WHEN 'booster' THEN v + sign(v) * 0.293e0 * 0.95
        WHEN 'dampener' THEN v - sign(v) * 0.293e0 * 0.95 WHEN 'negator' THEN v * -0.74 ELSE v END AS v)
    FROM one_back
), three_back AS (
    SELECT * REPLACE (CASE k3 WHEN 'booster' THEN v + sign(v) * 0.293e0 * 0.9
        WHEN 'dampener' THEN v - sign(v) * 0.293e0 * 0.9 WHEN 'negator' THEN v * -0.74 ELSE v END AS v)
    FROM two_back
)
SELECT headline_id,
       v * CASE WHEN place < but_place THEN 0.5 WHEN place > but_place THEN 1.5 ELSE 1 END AS v
FROM three_back
