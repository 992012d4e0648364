SELECT record_id, field_name, labels[1] AS label, label_ids[1] AS rule_id,
    coalesce(len(list_distinct(labels)), 0)::INT AS labels_matched
FROM $direct_values
WHERE field_name IN (SELECT field_name FROM label_rules WHERE profile = 'display')
