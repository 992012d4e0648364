WITH texts AS MATERIALIZED (
    SELECT DISTINCT review_id, brand AS named, field_name, field_text
    FROM brand_reviews JOIN $listing_members USING (record_id)
    WHERE brand IS NOT NULL AND field_name = 'Brand' AND kind = 'text'
), judged AS MATERIALIZED (
    SELECT 'display' AS profile, named, resolved
    FROM (WITH chosen AS (SELECT 'display' AS profile) FROM $resolved_texts)
    UNION ALL
    SELECT 'display_next', named, resolved
    FROM (WITH chosen AS (SELECT 'display_next' AS profile) FROM $resolved_texts)
), brands AS (
    SELECT profile, named AS brand FROM judged
    UNION
    SELECT profile, resolved FROM judged WHERE resolved IS NOT NULL
)
SELECT profile, brand,
    count(*) FILTER (named = brand) AS reviews,
    count(*) FILTER (named = brand AND resolved = brand) AS correct,
    count(*) FILTER (named = brand AND resolved <> brand) AS mislabeled,
    count(*) FILTER (named = brand AND resolved IS NULL) AS unresolved,
    count(*) FILTER (resolved = brand) AS labeled,
    correct / nullif(labeled, 0) AS label_precision,
    correct / nullif(reviews, 0) AS label_recall
FROM brands JOIN judged USING (profile)
GROUP BY profile, brand
