WITH presented AS (
    WITH chosen AS (SELECT 'presentation' AS profile), texts AS $listing_members
    SELECT record_id, field_name, resolved FROM $resolved_texts
)
SELECT record_id, listing_key,
    max(resolved) FILTER (field_name = 'Brand') AS brand,
    max(resolved) FILTER (field_name = 'AdaptiveSync') AS adaptive_sync,
    max(resolved) FILTER (field_name = 'VesaMount') AS vesa_mount,
    max(resolved) FILTER (field_name = 'Price') AS price
FROM $accepted_listings JOIN presented USING (record_id)
GROUP BY record_id, listing_key
