-- The lines that expand_payloads lists for each message. How it writes the payload is open.
WITH chosen AS (SELECT 'display' AS profile),
members AS $listing_members,
listed AS (
    SELECT record_id, concat_ws('=', field_name, field_text) AS line
    FROM $expanded_members
    WHERE token IS NOT NULL OR field_text IS NULL
        OR field_name NOT IN (SELECT packed_field FROM expand_rules JOIN chosen USING (profile))
), joined AS (
    SELECT record_id, string_agg(line, chr(10) ORDER BY line) AS lines FROM listed GROUP BY ALL
)
SELECT record_id, msg_key,
    CASE WHEN readable AND NOT list_has_any([m.kind FOR m IN decoded.members], ['object', 'array'])
        THEN coalesce(lines, '')
    END AS members
FROM $decoded_listings AS decoded LEFT JOIN joined USING (record_id)
