SELECT record_id, if(outcome = 'accepted', 'accepted', 'rejected') AS destination,
    listing_key AS out_key,
    payload IS NOT NULL AND outcome NOT IN ('non_scalar_value', 'null_value') AS has_payload,
    if(outcome = 'accepted', brand, NULL) AS brand,
    if(outcome = 'accepted', screen_size, NULL) AS screen_size,
    if(outcome = 'accepted', resolution, NULL) AS resolution,
    if(outcome = 'accepted', response_time, NULL) AS response_time,
    if(outcome = 'accepted', refresh_rate, NULL) AS refresh_rate,
    if(outcome = 'accepted', hdmi, NULL) AS hdmi,
    if(outcome = 'accepted', height_adjustment, NULL) AS height_adjustment
FROM $cleaned_listings
