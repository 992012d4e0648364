SELECT coalesce(b, '(all)') AS brand, coalesce(p, '(all)') AS panel_type,
    coalesce(r, '(all)') AS resolution,
    count(*) AS listings, min(inches) AS min_inches, max(inches) AS max_inches
FROM (
    SELECT coalesce(brand, '(unknown)') AS b, coalesce(panel_type, '(unknown)') AS p,
        coalesce(resolution, '(unknown)') AS r,
        try_cast(regexp_extract(screen_size, '\A\d+(\.\d+)?\z') AS DOUBLE) AS inches
    FROM $current_listings
)
GROUP BY CUBE (b, p, r)
HAVING count(*) > 0
