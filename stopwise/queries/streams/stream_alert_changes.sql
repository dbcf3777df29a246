-- uses: flat_alert_rows
WITH openings AS (
    FROM flat_alert_rows
    QUALIFY (cause, effect, severity_level, header_text, description_text) IS DISTINCT FROM
            lag((cause, effect, severity_level, header_text, description_text))
                OVER (PARTITION BY authority, entity_id ORDER BY received)
)
SELECT authority, entity_id, (row_number() OVER history)::INTEGER AS version,
       updated_at AS valid_from, lead(updated_at) OVER history AS valid_to,
       cause, effect, severity_level, header_text, description_text
FROM openings
WINDOW history AS (PARTITION BY authority, entity_id ORDER BY received)
