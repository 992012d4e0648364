-- Each row of `decoded` cleaned under the profile in `chosen`, with every record type's columns.
WITH members AS (
    SELECT record_id, unnest(members, recursive := true) FROM decoded
), texts AS $expanded_members, records AS (
    SELECT record_id,
        list(field_name ORDER BY field_name) FILTER (
            kind = 'json_null'
            AND field_name IN (SELECT field_name FROM $ruled_fields JOIN chosen USING (profile))
        ) AS ruled_nulls,
        map_from_entries(list((
            field_name,
            if(
                field_name IN ('Category', 'URL', 'FoundTime', 'ModelNumber', 'Price'),
                field_text, resolved
            )
        ))) AS normalized
    FROM $resolved_texts
    GROUP BY record_id
), arrivals AS (
    SELECT record_id,
        list(field_name ORDER BY field_name) FILTER (kind IN ('object', 'array')) AS nested_names,
        max(CASE kind WHEN 'text' THEN field_text WHEN 'json_null' THEN 'null' ELSE '' END)
            FILTER (field_name = 'URL') AS key_text,
        max(field_text) FILTER (field_name = 'Barcode') AS raw_barcode
    FROM members
    GROUP BY record_id
), assessed AS (
    SELECT decoded.* EXCLUDE (members), profile, nested_names, ruled_nulls, raw_barcode,
        CASE
            WHEN NOT readable THEN 'malformed_json'
            WHEN NOT list_has_all(field_names, ['URL', 'ModelNumber', 'FoundTime'])
                OR (profile <> 'drive' AND NOT list_contains(field_names, 'Brand'))
                THEN 'missing_required'
            WHEN nested_names IS NOT NULL THEN 'non_scalar_value'
            WHEN ruled_nulls IS NOT NULL THEN 'null_value'
            WHEN profile = 'drive' AND normalized['Capacity'] IS NOT NULL
                AND coalesce(normalized['Interface'], normalized['FormFactor']) IS NOT NULL
                THEN 'accepted'
            WHEN profile <> 'drive' AND list_count([
                normalized['ScreenSize'], normalized['Resolution'],
                normalized['ResponseTime'], normalized['RefreshRate']
            ]) >= 2 THEN 'accepted'
            ELSE 'too_few_fields'
        END AS outcome,
        if(outcome IN ('malformed_json', 'missing_required'), msg_key, md5(key_text))
            AS listing_key,
        if(outcome IN ('too_few_fields', 'accepted'), normalized, NULL) AS clean
    FROM decoded
    LEFT JOIN records USING (record_id)
    LEFT JOIN arrivals USING (record_id)
    JOIN chosen ON true
)
SELECT *,
    clean['Category'] AS category,
    clean['Brand'] AS brand,
    clean['ScreenSize'] AS screen_size,
    clean['Resolution'] AS resolution,
    clean['ResponseTime'] AS response_time,
    clean['RefreshRate'] AS refresh_rate,
    clean['PanelType'] AS panel_type,
    clean['AdaptiveSync'] AS adaptive_sync,
    clean['FoundTime'] AS found_time,
    clean['URL'] AS url,
    clean['ModelNumber'] AS model_number,
    clean['AspectRatio'] AS aspect_ratio,
    clean['PixelPitch'] AS pixel_pitch,
    clean['PixelDensity'] AS pixel_density,
    clean['Brightness'] AS brightness,
    clean['Curvature'] AS curvature,
    clean['DisplayArea'] AS display_area,
    clean['Price'] AS price,
    clean['VesaMount'] AS vesa_mount,
    clean['RemovableStand'] AS removable_stand,
    clean['HeightAdjustment'] AS height_adjustment,
    clean['PivotAdjustment'] AS pivot_adjustment,
    clean['SwivelAdjustment'] AS swivel_adjustment,
    clean['TiltAdjustment'] AS tilt_adjustment,
    clean['ForwardTilt'] AS forward_tilt,
    clean['BackwardTilt'] AS backward_tilt,
    clean['LeftSwivel'] AS left_swivel,
    clean['RightSwivel'] AS right_swivel,
    clean['VGA'] AS vga,
    clean['DVI'] AS dvi,
    clean['HDMI'] AS hdmi,
    clean['DisplayPort'] AS display_port,
    clean['Capacity'] AS capacity,
    clean['Interface'] AS interface,
    clean['FormFactor'] AS form_factor,
    clean['ReadSpeed'] AS read_speed,
    clean['WriteSpeed'] AS write_speed,
    clean['Cache'] AS cache,
    clean['Encryption'] AS encryption
FROM assessed
