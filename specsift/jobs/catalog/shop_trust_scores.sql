WITH RECURSIVE all_claims AS (
    SELECT DISTINCT shop, [brand, model_code, spec] AS item, value
    FROM $current_listings
    UNPIVOT (value FOR spec IN (screen_size, resolution, response_time, refresh_rate))
    WHERE brand IS NOT NULL AND model_code IS NOT NULL AND shop <> ''
), kept AS (
    FROM all_claims QUALIFY count(DISTINCT shop) OVER (PARTITION BY item) > 1
), scores AS (
    SELECT 0 AS iteration, shop, count(*) AS claims, 1::DOUBLE AS trust FROM kept GROUP BY shop
    UNION ALL
    SELECT iteration + 1, shop, count(*), avg(belief)
    FROM (
        SELECT iteration, shop,
            sum(trust) OVER (PARTITION BY item, value) / sum(trust) OVER (PARTITION BY item)
                AS belief
        FROM kept JOIN scores USING (shop)
        WHERE iteration < 10
    )
    GROUP BY iteration, shop
)
SELECT shop, claims, trust FROM scores WHERE iteration = 10
