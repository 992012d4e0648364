-- The fields that have a label or capture rule in each profile.
SELECT profile, field_name FROM label_rules UNION SELECT profile, field_name FROM capture_rules
