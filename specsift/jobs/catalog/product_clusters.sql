WITH RECURSIVE marks AS (
    SELECT listing_key, unnest([
        'page ' || listing_key,
        'product ' || model_code || ' ' || brand,
        'barcode ' || nullif(regexp_extract(raw_barcode, '\A\d{13}\z'), '')
    ]) AS mark
    FROM $current_listings
), links AS (
    SELECT DISTINCT a.listing_key AS here, b.listing_key AS there
    FROM marks AS a JOIN marks AS b USING (mark)
), reachable AS (
    FROM links
    UNION
    SELECT reachable.here, links.there FROM reachable JOIN links ON reachable.there = links.here
)
SELECT here AS listing_key, min(there) AS cluster_key, count(*) AS cluster_size
FROM reachable
GROUP BY here
