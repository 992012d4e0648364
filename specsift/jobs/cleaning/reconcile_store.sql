WITH compared AS (
    SELECT listing_key, record_id, stored.listing_key IS NOT NULL AS is_stored,
        concat_ws(',',
            if(feed.brand IS DISTINCT FROM stored.brand, 'brand', NULL),
            if(feed.model_number IS DISTINCT FROM stored.model_number, 'model_number', NULL),
            if(feed.screen_size IS DISTINCT FROM stored.screen_size, 'screen_size', NULL),
            if(feed.resolution IS DISTINCT FROM stored.resolution, 'resolution', NULL),
            if(feed.response_time IS DISTINCT FROM stored.response_time, 'response_time', NULL),
            if(feed.refresh_rate IS DISTINCT FROM stored.refresh_rate, 'refresh_rate', NULL),
            if(feed.price IS DISTINCT FROM stored.price, 'price', NULL)
        ) AS differences
    FROM $current_listings AS feed FULL JOIN stored_listings AS stored USING (listing_key)
)
SELECT listing_key,
    CASE
        WHEN NOT is_stored THEN 'only_feed'
        WHEN record_id IS NULL THEN 'only_store'
        WHEN differences = '' THEN 'same'
        ELSE 'different'
    END AS status,
    if(status IN ('same', 'different'), differences, NULL) AS differing_fields,
    record_id
FROM compared
