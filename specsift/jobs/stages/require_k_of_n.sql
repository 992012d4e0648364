SELECT record_id,
    count(field_name)::INT AS present_specs,
    count(resolved)::INT AS resolved_specs,
    present_specs >= 2 AS passes_raw,
    resolved_specs >= 2 AS passes
FROM raw_listings
LEFT JOIN (
    SELECT record_id, field_name, resolved
    FROM $listing_members LEFT JOIN $direct_values USING (record_id, field_name)
    WHERE field_name IN ('ScreenSize', 'Resolution', 'ResponseTime', 'RefreshRate')
) USING (record_id)
GROUP BY record_id
