WITH filled AS (
    SELECT record_id, listing_key, outcome,
        list_count([screen_size, resolution, response_time, refresh_rate]) AS own_specs,
        last_value(screen_size IGNORE NULLS) OVER so_far AS screen_size,
        last_value(resolution IGNORE NULLS) OVER so_far AS resolution,
        last_value(response_time IGNORE NULLS) OVER so_far AS response_time,
        last_value(refresh_rate IGNORE NULLS) OVER so_far AS refresh_rate
    FROM $cleaned_listings
    WHERE outcome IN ('accepted', 'too_few_fields')
    WINDOW so_far AS (PARTITION BY listing_key ORDER BY record_id)
)
SELECT * EXCLUDE (outcome, own_specs),
    (list_count([screen_size, resolution, response_time, refresh_rate]) - own_specs)::INT
        AS filled_specs,
    own_specs + filled_specs >= 2 AS rescued
FROM filled
WHERE outcome = 'too_few_fields'
