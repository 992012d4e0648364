SELECT listing_key, shop,
    count(DISTINCT day) AS scrape_days, min(day) AS first_day, max(day) AS last_day,
    (last_day - first_day) / (scrape_days - 1) AS usual_gap_days,
    (end_of_feed - last_day)::INT AS silent_days
FROM (
    SELECT *, sent_at::DATE AS day, max(sent_at::DATE) OVER () AS end_of_feed
    FROM $accepted_listings
)
GROUP BY listing_key, shop, end_of_feed
HAVING scrape_days >= 3 AND silent_days * (scrape_days - 1) >= 3 * (last_day - first_day)
