SELECT record_id, msg_key AS old_key,
    md5(CASE kind WHEN 'text' THEN field_text WHEN 'json_null' THEN 'null' ELSE '' END)
        AS listing_key
FROM $listing_members JOIN raw_listings USING (record_id)
WHERE field_name = 'URL'
