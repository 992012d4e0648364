WITH gaps AS (
    SELECT shop, sent_at, outcome,
        sent_at > lag(sent_at) OVER (PARTITION BY shop ORDER BY sent_at) + INTERVAL 30 MINUTE
            AS is_break
    FROM $cleaned_listings
    WHERE shop <> ''
), runs AS (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY shop ORDER BY sent_at) AS run FROM gaps
)
SELECT shop, min(sent_at) AS run_start, max(sent_at) AS run_end, count(*) AS messages,
    count(*) FILTER (outcome = 'accepted') AS accepted
FROM runs
GROUP BY shop, run
