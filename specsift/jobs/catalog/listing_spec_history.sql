WITH changes AS (
    SELECT *, [screen_size, resolution, response_time, refresh_rate] AS specs,
        specs IS DISTINCT FROM lag(specs) OVER (PARTITION BY listing_key ORDER BY record_id)
            AS is_start
    FROM $accepted_listings
), numbered AS (
    SELECT *,
        (sum(is_start::INT) OVER (PARTITION BY listing_key ORDER BY record_id))::INT AS version
    FROM changes
)
SELECT listing_key, version, min(record_id) AS from_record_id,
    lead(min(record_id)) OVER (PARTITION BY listing_key ORDER BY version) AS to_record_id,
    count(*) AS messages, screen_size, resolution, response_time, refresh_rate
FROM numbered
GROUP BY listing_key, version, screen_size, resolution, response_time, refresh_rate
