SELECT record_id, listing_key, brand, make_timestamp(found_seconds * 1000000) AS found_at, amount,
    try_cast(regexp_extract(screen_size, '\A\d+(\.\d+)?\z') AS DOUBLE) AS screen_inches,
    try_cast(regexp_extract(response_time, '\A\d+(\.\d+)?\z') AS DOUBLE) AS response_ms,
    try_cast(regexp_extract(refresh_rate, '\A\d+(\.\d+)?\z') AS DOUBLE) AS refresh_hz,
    try_cast(regexp_extract(resolution, '\A(\d{1,9})x\d{1,9}\z', 1) AS INT) AS width_px,
    try_cast(regexp_extract(resolution, '\A\d{1,9}x(\d{1,9})\z', 1) AS INT) AS height_px,
    curvature <> 'false' AS is_curved
FROM $accepted_listings
