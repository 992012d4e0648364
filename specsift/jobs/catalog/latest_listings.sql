SELECT listing_key, record_id, versions, url, found_time, brand, model_number, price,
    screen_size, resolution, response_time, refresh_rate
FROM $current_listings
