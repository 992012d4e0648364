WITH records AS (
    SELECT record_id, NOT readable OR record_id IN (
        SELECT record_id
        FROM $listing_members
        WHERE kind IN ('object', 'array') OR (
            kind = 'json_null'
            AND field_name IN (SELECT field_name FROM $ruled_fields WHERE profile = 'display')
        )
    ) AS failed
    FROM $decoded_listings
)
SELECT records.record_id, failed,
    max(field_text) FILTER (field_name = 'Category') AS category,
    max(resolved) FILTER (field_name = 'Brand') AS brand,
    max(resolved) FILTER (field_name = 'ScreenSize') AS screen_size,
    max(resolved) FILTER (field_name = 'Resolution') AS resolution,
    max(resolved) FILTER (field_name = 'ResponseTime') AS response_time,
    max(resolved) FILTER (field_name = 'RefreshRate') AS refresh_rate,
    max(resolved) FILTER (field_name = 'PanelType') AS panel_type,
    max(resolved) FILTER (field_name = 'AdaptiveSync') AS adaptive_sync,
    max(field_text) FILTER (field_name = 'FoundTime') AS found_time,
    max(field_text) FILTER (field_name = 'URL') AS url,
    max(field_text) FILTER (field_name = 'ModelNumber') AS model_number,
    max(resolved) FILTER (field_name = 'AspectRatio') AS aspect_ratio,
    max(resolved) FILTER (field_name = 'PixelPitch') AS pixel_pitch,
    max(resolved) FILTER (field_name = 'PixelDensity') AS pixel_density,
    max(resolved) FILTER (field_name = 'Brightness') AS brightness,
    max(resolved) FILTER (field_name = 'Curvature') AS curvature,
    max(resolved) FILTER (field_name = 'DisplayArea') AS display_area,
    max(field_text) FILTER (field_name = 'Price') AS price,
    max(resolved) FILTER (field_name = 'VesaMount') AS vesa_mount,
    max(resolved) FILTER (field_name = 'RemovableStand') AS removable_stand,
    max(resolved) FILTER (field_name = 'HeightAdjustment') AS height_adjustment,
    max(resolved) FILTER (field_name = 'PivotAdjustment') AS pivot_adjustment,
    max(resolved) FILTER (field_name = 'SwivelAdjustment') AS swivel_adjustment,
    max(resolved) FILTER (field_name = 'TiltAdjustment') AS tilt_adjustment,
    max(resolved) FILTER (field_name = 'ForwardTilt') AS forward_tilt,
    max(resolved) FILTER (field_name = 'BackwardTilt') AS backward_tilt,
    max(resolved) FILTER (field_name = 'LeftSwivel') AS left_swivel,
    max(resolved) FILTER (field_name = 'RightSwivel') AS right_swivel,
    max(resolved) FILTER (field_name = 'VGA') AS vga,
    max(resolved) FILTER (field_name = 'DVI') AS dvi,
    max(resolved) FILTER (field_name = 'HDMI') AS hdmi,
    max(resolved) FILTER (field_name = 'DisplayPort') AS display_port
FROM records
LEFT JOIN (FROM $direct_values SEMI JOIN (FROM records WHERE NOT failed) USING (record_id))
    USING (record_id)
GROUP BY ALL
