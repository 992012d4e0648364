SELECT record_id, field_name, resolved AS measure_text,
    CASE
        WHEN regexp_full_match(resolved, '\d+(\.\d+)?') THEN resolved::DOUBLE
        WHEN regexp_full_match(resolved, '\d+(\.\d+)?:\d+(\.\d+)?') THEN
            split_part(resolved, ':', 1)::DOUBLE / nullif(split_part(resolved, ':', 2)::DOUBLE, 0)
    END AS measure_number
FROM $direct_values
WHERE field_name IN (
    'ScreenSize', 'ResponseTime', 'RefreshRate', 'Brightness', 'DisplayArea', 'PixelPitch',
    'PixelDensity', 'AspectRatio'
)
