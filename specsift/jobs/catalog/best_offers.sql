WITH offers AS (
    FROM $current_listings
    WHERE brand IS NOT NULL AND model_code IS NOT NULL AND amount IS NOT NULL AND shop <> ''
    QUALIFY 1 = row_number() OVER (
        PARTITION BY brand, model_code, shop ORDER BY amount, listing_key
    )
)
SELECT brand, model_code, (row_number() OVER (product ORDER BY amount, listing_key))::INT AS place,
    shop, listing_key, amount, count(*) OVER product AS shops
FROM offers
WINDOW product AS (PARTITION BY brand, model_code)
QUALIFY place <= 3
