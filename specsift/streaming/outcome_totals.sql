-- The columns of stream_batch_reports that do not depend on how the stream is cut.
SELECT outcome, count(record_id) AS messages,
    min(record_id) AS first_record_id, max(record_id) AS last_record_id
FROM unnest([
    'accepted', 'malformed_json', 'missing_required', 'non_scalar_value', 'null_value',
    'too_few_fields'
]) AS outcomes(outcome)
LEFT JOIN $cleaned_listings USING (outcome)
GROUP BY outcome
