WITH items AS (
    FROM (FROM $cleaned_listings UNION ALL FROM $next_cleaned_listings)
    UNPIVOT INCLUDE NULLS (value FOR item IN (
        outcome, category, brand, screen_size, resolution, response_time, refresh_rate, panel_type,
        adaptive_sync, found_time, url, model_number, aspect_ratio, pixel_pitch, pixel_density,
        brightness, curvature, display_area, price, vesa_mount, removable_stand, height_adjustment,
        pivot_adjustment, swivel_adjustment, tilt_adjustment, forward_tilt, backward_tilt,
        left_swivel, right_swivel, vga, dvi, hdmi, display_port
    ))
)
SELECT record_id, item,
    max(value) FILTER (profile = 'display') AS old_value,
    max(value) FILTER (profile = 'display_next') AS new_value,
    CASE
        WHEN old_value IS NULL THEN 'gained' WHEN new_value IS NULL THEN 'lost' ELSE 'changed'
    END AS change_kind
FROM items
GROUP BY record_id, item
HAVING old_value IS DISTINCT FROM new_value
