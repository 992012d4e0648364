SELECT record_id, sent_at::DATE AS day, profile, outcome, listing_key, brand, panel_type,
    screen_size, resolution, response_time, refresh_rate
FROM (FROM $cleaned_listings UNION ALL FROM $next_cleaned_listings)
WHERE (profile = 'display_next') = (sent_at::DATE BETWEEN '2025-02-15' AND '2025-03-15')
