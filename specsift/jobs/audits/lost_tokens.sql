WITH chosen AS (SELECT 'display' AS profile), members AS $listing_members, lost AS (
    SELECT record_id, packed_field,
        translate(
            regexp_replace(token, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS token
    FROM $packed_tokens AS tokens
    WHERE NOT EXISTS (
        FROM expand_rules
        WHERE profile = 'display' AND packed_field = tokens.packed_field
            AND regexp_matches(tokens.token, pattern, 'i')
    )
)
SELECT packed_field, token, count(*) AS occurrences, count(DISTINCT record_id) AS messages
FROM lost
WHERE token <> ''
GROUP BY ALL
