-- The display feed cleaned under the rules in use.
WITH chosen AS (SELECT 'display' AS profile), decoded AS $decoded_listings
FROM $cleaned_messages
