WITH priced AS (
    SELECT listing_key, record_id, sent_at, brand, amount
    FROM $accepted_listings
    WHERE brand IS NOT NULL AND amount IS NOT NULL
), represented AS (
    FROM (SELECT *, sent_at::DATE + unnest(range(7))::INT AS day FROM priced)
    WHERE day <= (SELECT max(sent_at)::DATE FROM priced)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY listing_key, day ORDER BY sent_at DESC, record_id DESC
    )
)
SELECT day, brand, count(*) AS listings,
    min(amount) AS min_amount, max(amount) AS max_amount, avg(amount) AS mean_amount
FROM represented
GROUP BY ALL
