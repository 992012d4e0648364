SELECT record_id, field_name, own_text, token,
    own.resolved AS own_value, packed.resolved AS packed_value
FROM $direct_values AS own JOIN $expanded_values AS packed USING (record_id, field_name)
WHERE own.resolved IS DISTINCT FROM packed.resolved
