WITH chosen AS (SELECT 'display_next' AS profile), letters AS (
    SELECT *,
        already_nested OR NOT readable AS skipped,
        [name FOR name IN ['FoundTime', 'FoundEpoch'] IF name IN field_names][1] AS time_name,
        [name FOR name IN ['URL', 'url', 'Url'] IF name IN field_names][1] AS url_name
    FROM $decoded_letters
), renamed AS (
    SELECT record_id, msg_key, readable,
        coalesce(time_name <> 'FoundTime' OR url_name <> 'URL', false) AS repaired,
        [
            struct_pack(
                field_name := CASE member.field_name
                    WHEN time_name THEN 'FoundTime' WHEN url_name THEN 'URL' ELSE member.field_name
                END,
                kind := member.kind,
                field_text := member.field_text
            )
            FOR member IN members
        ] AS members
    FROM letters
    WHERE NOT skipped
), decoded AS (
    SELECT *, [member.field_name FOR member IN members] AS field_names FROM renamed
)
SELECT record_id AS letter_id, repaired, outcome, listing_key, found_time, brand,
    screen_size, resolution, response_time, refresh_rate
FROM $cleaned_messages
UNION ALL BY NAME
SELECT record_id AS letter_id, false AS repaired, 'skipped' AS outcome, msg_key AS listing_key
FROM letters
WHERE skipped
