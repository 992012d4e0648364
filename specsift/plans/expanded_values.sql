-- The members of the display feed after expansion, resolved under the rules in use.
WITH chosen AS (SELECT 'display' AS profile),
members AS $listing_members,
texts AS $expanded_members
FROM $resolved_texts
