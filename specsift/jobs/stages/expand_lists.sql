WITH chosen AS (SELECT 'display' AS profile), members AS $listing_members, cuts AS (
    SELECT coalesce(max(separators), '\n,') AS separators
    FROM expand_rules JOIN chosen USING (profile)
    WHERE packed_field = 'Connectors'
), counted AS (
    SELECT record_id, len(regexp_extract_all(field_text, '[^' || (FROM cuts) || ']+')) AS n
    FROM members
    WHERE field_name = 'Connectors'
)
SELECT record_id, coalesce(n, 0)::INT AS tokens,
    max(field_text) FILTER (field_name = 'VGA') AS vga,
    max(field_text) FILTER (field_name = 'DVI') AS dvi,
    max(field_text) FILTER (field_name = 'HDMI') AS hdmi,
    max(field_text) FILTER (field_name = 'DisplayPort') AS display_port
FROM $decoded_listings
LEFT JOIN counted USING (record_id)
LEFT JOIN $expanded_members USING (record_id)
WHERE readable
GROUP BY ALL
