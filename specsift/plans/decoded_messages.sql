-- Each row of `messages` with whether it is readable, its members and the shop of its URL.
WITH tokens AS (
    SELECT record_id, unnest(pieces) AS token, generate_subscripts(pieces, 1) AS place
    FROM (
        SELECT record_id,
            regexp_extract_all(
                payload, '(?s)"(?:[^"\\]|\\.)*"|[^ \t\r\n{}\[\]:,"]+|[{}\[\]:,"]'
            ) AS pieces
        FROM messages
        WHERE regexp_matches(payload, '^[ \t\r\n]*\{')
    )
), levelled AS (
    SELECT *,
        sum((token IN ('{', '['))::INT - (token IN ('}', ']'))::INT) OVER in_order AS depth,
        lead(token) OVER in_order AS next_token,
        lead(token, 2) OVER in_order AS value
    FROM tokens
    WINDOW in_order AS (PARTITION BY record_id ORDER BY place)
), first_object AS (
    SELECT * FROM levelled
    QUALIFY place <= min(place) FILTER (depth = 0) OVER (PARTITION BY record_id)
), strictly_valid AS (
    SELECT record_id
    FROM first_object
    GROUP BY record_id
    HAVING json_valid(string_agg(token, ' ' ORDER BY place))
        AND NOT bool_or(regexp_matches(token, '(?i)^-?(nan|inf)'))
        AND NOT bool_or(token = ',' AND next_token IN ('}', ']'))
), last_values AS (
    SELECT record_id, try(token ->> '$') AS field_name, arg_max(value, place) AS value
    FROM first_object SEMI JOIN strictly_valid USING (record_id)
    WHERE depth = 1 AND next_token = ':'
    GROUP BY ALL
), fields AS (
    SELECT record_id, field_name,
        CASE value
            WHEN 'null' THEN 'json_null' WHEN '{' THEN 'object' WHEN '[' THEN 'array' ELSE 'text'
        END AS kind,
        CASE
            WHEN starts_with(value, '"') THEN try(value ->> '$') WHEN kind = 'text' THEN value
        END AS field_text
    FROM last_values
), records AS (
    SELECT record_id,
        list(struct_pack(field_name, kind, field_text)) AS members,
        max(field_text) FILTER (field_name = 'URL') AS url
    FROM fields
    GROUP BY record_id
)
SELECT messages.*,
    record_id IN (SELECT record_id FROM strictly_valid) AS readable,
    coalesce(members, []) AS members,
    [member.field_name FOR member IN coalesce(members, [])] AS field_names,
    translate(
        regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS shop
FROM messages LEFT JOIN records USING (record_id)
