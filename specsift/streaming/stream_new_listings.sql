SELECT listing_key, record_id, sent_at, url, brand, price
FROM $accepted_listings ANTI JOIN stored_listings USING (listing_key)
QUALIFY record_id = min(record_id) OVER (PARTITION BY listing_key)
