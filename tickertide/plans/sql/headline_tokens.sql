WITH pieces AS (
    SELECT headline_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (SELECT headline_id, regexp_split_to_array(headline, '[\t-\r\x85\pZ]') AS parts FROM headlines)
)
SELECT headline_id, place, regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS written,
       lower(written) AS token
FROM pieces
WHERE length(written) >= 2
