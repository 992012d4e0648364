WITH numbers AS (
    SELECT listing_key, record_id,
        try_cast(regexp_extract(resolution, '\A(\d+)x\d+\z', 1) AS DOUBLE) AS width,
        try_cast(regexp_extract(resolution, '\A\d+x(\d+)\z', 1) AS DOUBLE) AS height,
        try_cast(regexp_extract(screen_size, '\A\d+(\.\d+)?\z') AS DOUBLE) AS inches,
        try_cast(regexp_extract(pixel_density, '\A\d+(\.\d+)?\z') AS DOUBLE) AS stated_ppi
    FROM $current_listings
)
SELECT listing_key, record_id, stated_ppi,
    sqrt(width * width + height * height) / inches AS implied_ppi,
    stated_ppi / nullif(implied_ppi, 0) AS ratio,
    coalesce(ratio BETWEEN 0.95 AND 1.05, false) AS is_consistent
FROM numbers
WHERE width IS NOT NULL AND inches > 0 AND stated_ppi > 0
