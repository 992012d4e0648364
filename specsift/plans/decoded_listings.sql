-- The display feed, decoded.
WITH messages AS (FROM raw_listings)
FROM $decoded_messages
