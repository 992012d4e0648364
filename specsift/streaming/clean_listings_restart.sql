SELECT record_id, destination, out_key, 1::BIGINT AS copies FROM $clean_listings_stream
