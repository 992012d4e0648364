SELECT record_id, field_name, captured, capture_ids[1] AS rule_id
FROM $direct_values
WHERE field_name IN (SELECT field_name FROM capture_rules WHERE profile = 'display')
