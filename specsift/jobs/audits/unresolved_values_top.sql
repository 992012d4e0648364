SELECT field_name,
    (row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, field_text))::INT AS place,
    field_text AS raw_text, count(*) AS messages, min(record_id) AS first_record_id
FROM $expanded_values
WHERE kind = 'text' AND resolved IS NULL
    AND field_name IN (SELECT field_name FROM $ruled_fields WHERE profile = 'display')
GROUP BY field_name, field_text
QUALIFY place <= 20
