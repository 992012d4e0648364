-- One row per readable message of the display feed and name.
SELECT record_id, sent_at, shop, unnest(members, recursive := true) FROM $decoded_listings
