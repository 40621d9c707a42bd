-- uses: posts, removal_words
-- DuckDB's \b knows only ASCII, so each word boundary is spelled out as the two marks ⟧⟦.
WITH patterns AS (
    SELECT word, regexp_escape(trim(regexp_replace(word, '[\pL\pN_]+', '⟧⟦\0⟧⟦', 'g'), '⟧⟦')) AS marked
    FROM removal_words
), choices AS (
    SELECT title, string_agg(marked, '|' ORDER BY length(word) DESC) AS choice
    FROM (SELECT DISTINCT title FROM posts) JOIN patterns ON contains(title, word)
    GROUP BY title
), cleaned AS (
    SELECT title, regexp_replace(
        regexp_replace(title, '[\pL\pN_]+', '⟧⟦\0⟧⟦', 'g'),
        '⟦(?:' || choice || ')⟧(?:⟦[\t-\r\x85\pZ]+)?', '', 'g'
    ) AS marked
    FROM choices
)
SELECT posts.*, coalesce(translate(marked, '⟧⟦', ''), title) AS clean_title
FROM posts LEFT JOIN cleaned USING (title)
