SELECT record_id, field_name, resolved AS feature_value,
    CASE
        WHEN resolved IN ('true', 'false') THEN 'flag'
        WHEN regexp_full_match(resolved, '\d+(\.\d+)?') THEN 'measure'
        WHEN regexp_full_match(resolved, '\d+(\.\d+)? \d+(\.\d+)?') THEN 'dimensions'
        ELSE 'none'
    END AS form,
    if(form IN ('measure', 'dimensions'), split_part(resolved, ' ', 1), NULL)::DOUBLE
        AS first_number,
    if(form = 'dimensions', split_part(resolved, ' ', 2), NULL)::DOUBLE AS second_number,
    if(form = 'none', NULL, resolved <> 'false') AS has_feature
FROM $expanded_values
WHERE kind = 'text' AND field_name IN (
    'Curvature', 'VesaMount', 'RemovableStand', 'HeightAdjustment', 'PivotAdjustment',
    'SwivelAdjustment', 'TiltAdjustment', 'ForwardTilt', 'BackwardTilt', 'LeftSwivel', 'RightSwivel'
)
