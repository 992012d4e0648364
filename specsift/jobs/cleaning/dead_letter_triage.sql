WITH causes AS (
    SELECT *,
        [name FOR name IN ['URL', 'Brand', 'ModelNumber', 'FoundTime'] IF name NOT IN field_names]
            AS missing,
        CASE
            WHEN payload IS NULL THEN 'no_payload'
            WHEN NOT readable THEN 'unreadable'
            WHEN already_nested THEN 'already_nested'
            WHEN missing <> [] THEN 'missing_required'
            ELSE 'other'
        END AS cause
    FROM $decoded_letters
)
SELECT date_trunc('week', sent_at)::DATE AS week, cause,
    if(cause = 'missing_required', array_to_string(missing, ','), '') AS missing_names,
    count(*) AS letters,
    count(DISTINCT msg_key) AS distinct_keys,
    min(record_id) AS first_letter_id
FROM causes
GROUP BY ALL
