WITH resolutions AS $expanded_values, matches AS (
    SELECT 'label' AS rule_kind, unnest(label_ids) AS rule_id,
        if(method = 'label', label_ids[1], NULL) AS winner, record_id
    FROM resolutions
    UNION ALL
    SELECT 'capture', unnest(capture_ids), if(method = 'capture', capture_ids[1], NULL), record_id
    FROM resolutions
), declared AS (
    SELECT 'label' AS rule_kind, rule_id, field_name FROM label_rules WHERE profile = 'display'
    UNION ALL
    SELECT 'capture', rule_id, field_name FROM capture_rules WHERE profile = 'display'
)
SELECT rule_kind, rule_id, field_name,
    count(record_id) AS hits,
    count(*) FILTER (winner = rule_id) AS wins,
    CASE WHEN hits = 0 THEN 'dead' WHEN wins = 0 THEN 'shadowed' ELSE 'live' END AS status
FROM declared LEFT JOIN matches USING (rule_kind, rule_id)
GROUP BY rule_kind, rule_id, field_name
