SELECT record_id, outcome, listing_key,
    category, brand, screen_size, resolution, response_time, refresh_rate, panel_type,
    adaptive_sync, found_time, url, model_number, aspect_ratio, pixel_pitch, pixel_density,
    brightness, curvature, display_area, price, vesa_mount, removable_stand, height_adjustment,
    pivot_adjustment, swivel_adjustment, tilt_adjustment, forward_tilt, backward_tilt, left_swivel,
    right_swivel, vga, dvi, hdmi, display_port
FROM $cleaned_listings
