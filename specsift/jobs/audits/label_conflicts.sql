SELECT field_name, resolved AS winning_label, losing_label,
    count(*) AS messages,
    count(DISTINCT field_text) AS spellings,
    length(resolved) = length(losing_label) AS is_tie
FROM (SELECT *, unnest(list_distinct(labels)) AS losing_label FROM $expanded_values)
WHERE method = 'label' AND losing_label <> resolved
GROUP BY ALL
