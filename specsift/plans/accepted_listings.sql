-- The accepted messages, with their model code, amount and scrape time where they have one.
SELECT *,
    nullif(upper(regexp_replace(model_number, '[^A-Za-z0-9]', '', 'g')), '') AS model_code,
    nullif(try_cast(
        regexp_extract(replace(price, ',', ''), '\A\$(\d{1,9}(\.\d\d)?)\z', 1) AS DECIMAL(11, 2)
    ), 0) AS amount,
    try_cast(regexp_extract(found_time, '\A\d{1,10}\z') AS BIGINT) AS found_seconds
FROM $cleaned_listings
WHERE outcome = 'accepted'
