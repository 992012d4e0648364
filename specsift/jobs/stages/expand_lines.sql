WITH chosen AS (SELECT 'display' AS profile), members AS $listing_members, cuts AS (
    SELECT coalesce(max(separators), '\n') AS separators
    FROM expand_rules JOIN chosen USING (profile)
    WHERE packed_field = 'Ergonomics'
), counted AS (
    SELECT record_id, len(regexp_extract_all(field_text, '[^' || (FROM cuts) || ']+')) AS n
    FROM members
    WHERE field_name = 'Ergonomics'
)
SELECT record_id, coalesce(n, 0)::INT AS tokens,
    max(field_text) FILTER (field_name = 'HeightAdjustment') AS height_adjustment,
    max(field_text) FILTER (field_name = 'TiltAdjustment') AS tilt_adjustment,
    max(field_text) FILTER (field_name = 'SwivelAdjustment') AS swivel_adjustment,
    max(field_text) FILTER (field_name = 'PivotAdjustment') AS pivot_adjustment
FROM $decoded_listings
LEFT JOIN counted USING (record_id)
LEFT JOIN $expanded_members USING (record_id)
WHERE readable
GROUP BY ALL
