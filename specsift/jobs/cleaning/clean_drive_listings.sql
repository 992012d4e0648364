WITH chosen AS (SELECT 'drive' AS profile),
messages AS (FROM raw_drives),
decoded AS $decoded_messages
SELECT record_id, outcome, listing_key,
    category, url, found_time, model_number, price, brand, capacity, interface, form_factor,
    read_speed, write_speed, cache, encryption
FROM $cleaned_messages
