-- `members` after expansion under the profile in `chosen`.
WITH chosen_tokens AS (
    SELECT record_id, target_field AS field_name, arg_max(token, place) AS token
    FROM $packed_tokens JOIN expand_rules USING (packed_field) JOIN chosen USING (profile)
    WHERE regexp_matches(token, pattern, 'i')
    GROUP BY ALL
)
SELECT record_id, field_name, token, field_text AS own_text,
    if(token IS NULL, kind, 'text') AS kind,
    coalesce(token, field_text) AS field_text
FROM members FULL JOIN chosen_tokens USING (record_id, field_name)
