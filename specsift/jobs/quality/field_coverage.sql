SELECT field_name,
    (SELECT count(*) FROM $decoded_listings WHERE readable) - count(record_id) AS absent,
    count(*) FILTER (kind <> 'text') AS not_text,
    count(*) FILTER (method = 'capture') AS by_capture,
    count(*) FILTER (method = 'label') AS by_label,
    count(field_text) - count(resolved) AS unresolved,
    count(DISTINCT resolved) AS distinct_values,
    count(resolved) / nullif(count(field_text), 0) AS resolve_rate
FROM (SELECT field_name FROM $ruled_fields WHERE profile = 'display')
LEFT JOIN $expanded_values USING (field_name)
GROUP BY field_name
