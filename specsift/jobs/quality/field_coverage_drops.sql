WITH slots AS (
    SELECT record_id, shop, date_trunc('week', sent_at)::DATE AS week,
        unnest((SELECT list(field_name) FROM $ruled_fields WHERE profile = 'display')) AS field_name
    FROM $decoded_listings
    WHERE readable
), weekly AS (
    SELECT shop, week, field_name, count(*) AS messages, count(resolved) AS resolved
    FROM slots LEFT JOIN $expanded_values USING (record_id, field_name)
    GROUP BY ALL
)
SELECT this.*,
    this.resolved / this.messages AS coverage,
    previous.resolved / previous.messages AS previous_coverage,
    coalesce(
        this.messages >= 20 AND previous.messages >= 20
        AND 2 * previous.resolved >= previous.messages
        AND 2 * this.resolved * previous.messages < previous.resolved * this.messages,
        false
    ) AS is_drop
FROM weekly AS this
LEFT JOIN weekly AS previous
    ON (previous.shop, previous.field_name, previous.week + 7)
        = (this.shop, this.field_name, this.week)
