SELECT 'display' AS topic, record_id, outcome, listing_key, brand, model_number
FROM $clean_listings
UNION ALL
SELECT 'drive', record_id, outcome, listing_key, brand, model_number
FROM $clean_drive_listings
