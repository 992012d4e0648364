SELECT * EXCLUDE (action, hdmi) FROM $upsert_listing_store
