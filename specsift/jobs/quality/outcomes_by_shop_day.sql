SELECT shop, sent_at::DATE AS day, count(*) AS messages,
    count(*) FILTER (outcome = 'accepted') AS accepted,
    count(*) FILTER (outcome = 'malformed_json') AS malformed_json,
    count(*) FILTER (outcome = 'missing_required') AS missing_required,
    count(*) FILTER (outcome = 'non_scalar_value') AS non_scalar_value,
    count(*) FILTER (outcome = 'null_value') AS null_value,
    count(*) FILTER (outcome = 'too_few_fields') AS too_few_fields,
    avg((outcome <> 'accepted')::INT) AS reject_rate
FROM $cleaned_listings
GROUP BY ALL
