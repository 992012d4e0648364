SELECT record_id, field_name, resolved, method
FROM $direct_values
WHERE field_name IN (SELECT field_name FROM $ruled_fields WHERE profile = 'display')
