WITH fresh AS (
    FROM $accepted_listings
    WHERE amount IS NOT NULL AND found_seconds IS NOT NULL
    QUALIFY found_seconds > coalesce(max(found_seconds) OVER (
        PARTITION BY listing_key ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), -1)
)
SELECT record_id, listing_key,
    lag(record_id) OVER page AS previous_record_id,
    lag(amount) OVER page AS old_amount,
    amount AS new_amount,
    if(new_amount > old_amount, 'up', 'down') AS direction
FROM fresh
WINDOW page AS (PARTITION BY listing_key ORDER BY record_id)
QUALIFY new_amount <> old_amount
