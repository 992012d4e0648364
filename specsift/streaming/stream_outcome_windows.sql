SELECT window_start, count(*) AS messages, count(*) FILTER (outcome <> 'accepted') AS rejected,
    rejected / count(*) AS reject_rate,
    count(*) >= 20 AND 4 * rejected > count(*) AS is_alert
FROM (
    SELECT outcome, date_trunc('hour', sent_at) - to_hours(unnest(range(6))) AS window_start
    FROM $cleaned_listings
)
GROUP BY window_start
