SELECT record_id, field_name AS port, if(token IS NULL, 'direct', 'packed') AS origin,
    resolved AS port_value,
    try_cast(regexp_extract(resolved, '\A\d{1,9}\z') AS INT) AS port_count,
    CASE resolved WHEN 'true' THEN true WHEN 'false' THEN false ELSE port_count > 0 END AS has_port
FROM $expanded_values
WHERE kind = 'text' AND field_name IN ('VGA', 'DVI', 'HDMI', 'DisplayPort')
