WITH votes AS (
    SELECT brand, model_code, spec, value, count(*) AS n
    FROM $current_listings
    UNPIVOT INCLUDE NULLS (value FOR spec IN (screen_size, resolution, response_time, refresh_rate))
    WHERE brand IS NOT NULL AND model_code IS NOT NULL
    GROUP BY ALL
), winners AS (
    SELECT brand, model_code, spec, sum(n)::BIGINT AS listings, count(value) AS opinions,
        first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS winner
    FROM votes
    GROUP BY ALL
)
SELECT brand, model_code, listings,
    max(winner) FILTER (spec = 'screen_size') AS screen_size,
    max(winner) FILTER (spec = 'resolution') AS resolution,
    max(winner) FILTER (spec = 'response_time') AS response_time,
    max(winner) FILTER (spec = 'refresh_rate') AS refresh_rate,
    (count(*) FILTER (opinions > 1))::INT AS disputed_specs
FROM winners
GROUP BY ALL
