SELECT record_id,
    CASE
        WHEN NOT passes THEN 'invalid'
        WHEN field_text = 'Television' THEN 'television'
        WHEN field_text = 'Monitor' THEN 'monitor'
        ELSE 'other'
    END AS branch,
    msg_key, payload
FROM raw_listings
JOIN $require_fields USING (record_id)
LEFT JOIN (FROM $listing_members WHERE field_name = 'Category') USING (record_id)
