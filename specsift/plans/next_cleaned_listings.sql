-- The display feed cleaned under the proposed rules.
WITH chosen AS (SELECT 'display_next' AS profile), decoded AS $decoded_listings
FROM $cleaned_messages
