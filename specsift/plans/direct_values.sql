-- The texts of the display feed as scraped, resolved under the rules in use.
WITH chosen AS (SELECT 'display' AS profile), texts AS (FROM $listing_members WHERE kind = 'text')
FROM $resolved_texts
