WITH unresolved AS (
    SELECT field_text AS raw_text, count(*) AS messages,
        lower(regexp_replace(field_text, '[^A-Za-z0-9]', '', 'g')) AS reduced_text
    FROM $direct_values
    WHERE field_name = 'Brand' AND resolved IS NULL
    GROUP BY ALL
), brands AS (
    SELECT label, lower(regexp_replace(label, '[^A-Za-z0-9]', '', 'g')) AS reduced_label
    FROM label_rules
    WHERE profile = 'display' AND field_name = 'Brand'
)
SELECT raw_text, messages, label AS suggested_brand,
    levenshtein(reduced_text, reduced_label)::INT AS distance
FROM unresolved LEFT JOIN brands ON levenshtein(reduced_text, reduced_label) <= 2
QUALIFY row_number() OVER (PARTITION BY raw_text ORDER BY distance, label) = 1
