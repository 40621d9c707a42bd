-- uses: cleaned_posts
SELECT *, regexp_extract_all(array_to_string(regexp_extract_all(
    regexp_replace(coalesce(clean_title, ''), '[A-Z][a-z]', '#', 'g'),
    '[A-Z](?:[\t-\r\x85\pZ]?[A-Z])+'
), ' '), '[A-Z]+') AS tokens
FROM cleaned_posts
