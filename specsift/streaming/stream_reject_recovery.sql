WITH scrapes AS (SELECT record_id, listing_key, outcome, sent_at FROM $cleaned_listings)
SELECT reject.record_id, reject.listing_key, reject.outcome AS reject_reason,
    later.record_id AS recovery_record_id,
    date_sub('second', reject.sent_at, later.sent_at) AS wait_seconds
FROM scrapes AS reject
LEFT JOIN (FROM scrapes WHERE outcome = 'accepted') AS later
    ON later.listing_key = reject.listing_key
    AND later.sent_at > reject.sent_at AND later.sent_at <= reject.sent_at + INTERVAL 72 HOUR
WHERE reject.outcome IN ('non_scalar_value', 'null_value', 'too_few_fields')
QUALIFY 1 = row_number() OVER (
    PARTITION BY reject.record_id ORDER BY later.sent_at, later.record_id
)
