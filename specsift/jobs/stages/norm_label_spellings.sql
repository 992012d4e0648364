SELECT field_name, field_text AS raw_text, resolved AS label, count(*) AS messages,
    count(*) / sum(count(*)) OVER (PARTITION BY field_name, resolved) AS label_share
FROM $direct_values
WHERE field_name IN ('Brand', 'PanelType', 'AdaptiveSync', 'Resolution')
GROUP BY field_name, field_text, resolved
