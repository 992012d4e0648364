SELECT shop, field_name, count(*) AS messages,
    count(*) FILTER (kind IN ('object', 'array')) AS nested_values,
    min(sent_at) AS first_sent,
    max(sent_at) AS last_sent
FROM $listing_members
WHERE field_name NOT IN ('Category', 'URL', 'FoundTime', 'ModelNumber', 'Price')
    AND field_name NOT IN (SELECT field_name FROM $ruled_fields WHERE profile = 'display')
    AND field_name NOT IN (SELECT packed_field FROM expand_rules WHERE profile = 'display')
GROUP BY ALL
