SELECT upper(regexp_replace(word, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS word, is_common
FROM (SELECT word, true AS is_common FROM common_words UNION ALL SELECT word, false FROM stop_words)
