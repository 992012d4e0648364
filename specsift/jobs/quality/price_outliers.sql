SELECT record_id, brand, model_code, amount,
    quantile_disc(amount, 0.5) OVER product AS median_amount,
    count(*) OVER product AS product_messages,
    if(amount > median_amount, 'high', 'low') AS direction
FROM $accepted_listings
WHERE brand IS NOT NULL AND model_code IS NOT NULL AND amount IS NOT NULL
WINDOW product AS (PARTITION BY brand, model_code)
QUALIFY product_messages >= 5 AND (amount > 5 * median_amount OR 5 * amount < median_amount)
