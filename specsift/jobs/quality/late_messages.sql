SELECT record_id, msg_key, sent_at,
    max(sent_at) OVER (ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS newest_before,
    date_sub('second', sent_at, newest_before) AS late_seconds
FROM raw_listings
QUALIFY sent_at < newest_before - INTERVAL 1 HOUR
