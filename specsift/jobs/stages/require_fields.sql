SELECT record_id, missing = [] AS passes,
    if(readable, coalesce(array_to_string(missing, ','), ''), NULL) AS missing_names
FROM (
    SELECT *,
        [name FOR name IN ['URL', 'Brand', 'ModelNumber', 'FoundTime'] IF name NOT IN field_names]
            AS missing
    FROM $decoded_listings
)
