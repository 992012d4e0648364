WITH parts AS (
    SELECT listing_key,
        split_part(url[strpos(url, '://') + 3:], '#', 1) AS rest,
        regexp_extract(rest, '^[^/?]*') AS host,
        split_part(rest[length(host) + 1:], '?', 1) AS path,
        list_filter(
            string_split(rest[length(host) + length(path) + 2:], '&'),
            lambda item: item <> '' AND NOT starts_with(item, 'utm_')
        ) AS items
    FROM $accepted_listings
    WHERE contains(url, '://')
), variants AS (
    SELECT listing_key, count(*) AS n,
        translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            || rtrim(path, '/') || if(items = [], '', '?' || array_to_string(items, '&')) AS address
    FROM parts
    GROUP BY ALL
)
SELECT address, count(*) AS distinct_keys, sum(n)::BIGINT AS messages,
    first(listing_key ORDER BY n DESC, listing_key) AS main_key
FROM variants
GROUP BY address
HAVING count(*) > 1
