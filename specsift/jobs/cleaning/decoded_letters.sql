-- The distinct dead letters, decoded.
WITH messages AS (
    SELECT DISTINCT letter_id AS record_id, sent_at, msg_key, payload FROM dead_letters
)
SELECT *,
    list_has_all(
        [member.field_name FOR member IN members IF member.kind = 'object'],
        ['Ergonomics', 'Connectivity']
    ) AS already_nested
FROM $decoded_messages
