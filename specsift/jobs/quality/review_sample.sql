SELECT record_id, shop, outcome,
    (row_number() OVER (stratum ORDER BY md5(record_id::VARCHAR), record_id))::INT AS place,
    count(*) OVER stratum AS stratum_size,
    stratum_size / least(stratum_size, 10) AS weight
FROM $cleaned_listings
WINDOW stratum AS (PARTITION BY shop, outcome)
QUALIFY place <= 10
