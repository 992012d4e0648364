-- Each row of `texts` with the rules of the profile in `chosen` that match it, winners first.
WITH spellings AS (
    SELECT DISTINCT field_name, field_text FROM texts
), labelled AS (
    SELECT field_name, field_text,
        list(label ORDER BY length(label) DESC, rule_id) AS labels,
        list(rule_id ORDER BY length(label) DESC, rule_id) AS label_ids
    FROM spellings JOIN label_rules USING (field_name) JOIN chosen USING (profile)
    WHERE regexp_matches(field_text, pattern, 'i')
    GROUP BY ALL
), capture_groups AS (
    SELECT *,
        len(regexp_extract_all(regexp_replace(pattern, '\\.|\[[^\]]*\]', '_', 'g'), '\([^?]')) AS n,
        replace(array_to_string(['\' || i FOR i IN generate_series(1, n)], ','), ',', joiner)
            AS template
    FROM capture_rules JOIN chosen USING (profile)
), captures AS (
    SELECT field_name, field_text,
        list(rule_id ORDER BY rule_id DESC) AS capture_ids,
        arg_max(
            regexp_replace(field_text, '\A(?:' || pattern || ')\z', template, 'i'), rule_id
        ) AS untrimmed
    FROM spellings JOIN capture_groups USING (field_name)
    WHERE n > 0 AND regexp_full_match(field_text, pattern, 'i')
    GROUP BY ALL
)
SELECT texts.*, labels, label_ids, capture_ids,
    nullif(regexp_replace(untrimmed, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g'), '') AS captured,
    coalesce(captured, labels[1]) AS resolved,
    CASE
        WHEN captured IS NOT NULL THEN 'capture' WHEN labels IS NOT NULL THEN 'label' ELSE 'none'
    END AS method
FROM texts
LEFT JOIN labelled USING (field_name, field_text)
LEFT JOIN captures USING (field_name, field_text)
