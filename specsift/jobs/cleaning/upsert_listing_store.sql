WITH candidates AS (
    SELECT listing_key, record_id, found_time, url, brand,
        screen_size, resolution, response_time, refresh_rate, price, hdmi
    FROM $accepted_listings
    UNION ALL
    SELECT listing_key, NULL, found_time, url, brand,
        screen_size, resolution, response_time, refresh_rate, price, connectivity.hdmi
    FROM stored_listings
)
SELECT listing_key,
    CASE
        WHEN record_id IS NULL THEN 'kept'
        WHEN listing_key IN (SELECT listing_key FROM stored_listings) THEN 'updated'
        ELSE 'inserted'
    END AS action,
    * EXCLUDE (listing_key)
FROM candidates
QUALIFY 1 = row_number() OVER (
    PARTITION BY listing_key
    ORDER BY try_cast(regexp_extract(found_time, '\A\d{1,10}\z') AS BIGINT) DESC NULLS LAST,
        record_id DESC NULLS LAST
)
