SELECT record_id, outcome AS reject_reason,
    CASE outcome
        WHEN 'malformed_json' THEN 'decode' WHEN 'non_scalar_value' THEN 'expand' ELSE 'normalize'
    END AS stage,
    array_to_string(coalesce(nested_names, ruled_nulls), ',') AS bad_fields,
    payload AS raw_payload
FROM $cleaned_listings
WHERE outcome IN ('malformed_json', 'non_scalar_value', 'null_value')
