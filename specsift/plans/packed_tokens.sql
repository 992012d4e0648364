-- The tokens of the packed fields among `members`, under the profile in `chosen`.
SELECT record_id, packed_field, unnest(pieces) AS token, generate_subscripts(pieces, 1) AS place
FROM (
    SELECT record_id, packed_field,
        list_filter(
            string_split(
                translate(field_text, separators, repeat(separators[1], length(separators))),
                separators[1]
            ),
            lambda piece: piece <> ''
        ) AS pieces
    FROM members
    JOIN (SELECT DISTINCT packed_field, separators FROM expand_rules JOIN chosen USING (profile))
        ON field_name = packed_field
)
