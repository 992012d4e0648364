SELECT record_id, field_name, if(kind IN ('object', 'array'), 'nested', kind) AS kind, field_text
FROM $listing_members
