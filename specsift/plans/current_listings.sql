-- For each page, the accepted message that arrived last.
SELECT *, count(*) OVER (PARTITION BY listing_key) AS versions
FROM $accepted_listings
QUALIFY record_id = max(record_id) OVER (PARTITION BY listing_key)
