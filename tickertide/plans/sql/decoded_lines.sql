WITH objects AS (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS body
    FROM post_feed
), numbers AS (
    SELECT *, TRY_CAST(regexp_extract(body ->> 'id', '^[0-9]+$') AS BIGINT) AS post_id,
           TRY_CAST(regexp_extract(body ->> 'created_utc', '^[0-9]+$') AS BIGINT) AS created_utc
    FROM objects
)
SELECT *, CASE
    WHEN regexp_full_match(coalesce(payload, ''), '[\t-\r\x85\pZ]*') THEN 'blank'
    WHEN body IS NULL THEN 'malformed'
    WHEN post_id IS NULL THEN 'bad_id'
    WHEN created_utc IS NULL OR created_utc >= 4102444800 THEN 'bad_time' END AS reason
FROM numbers
