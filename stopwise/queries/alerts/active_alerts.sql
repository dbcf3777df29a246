-- uses: upsert_alerts, replace_alert_periods, replace_alert_translations
WITH texts AS (
    FROM replace_alert_translations
    WHERE text_value IS NOT NULL AND (language IS NULL OR lower(language) IN ('fr', 'en'))
    QUALIFY row_number() OVER (
        PARTITION BY authority, entity_id, field_name
        ORDER BY lower(language) DESC NULLS LAST, pos) = 1
), periods AS (
    SELECT authority, entity_id, epoch(TIMESTAMP '2025-03-31 08:00:00')::BIGINT AS now,
           (start_time IS NULL OR start_time <= now) AND (end_time IS NULL OR end_time > now) covers
    FROM replace_alert_periods
)
SELECT authority, entity_id, cause, effect, severity_level,
       h.text_value AS header_text, d.text_value AS description_text
FROM upsert_alerts
LEFT JOIN (FROM texts WHERE field_name = 'header_text') h USING (authority, entity_id)
LEFT JOIN (FROM texts WHERE field_name = 'description_text') d USING (authority, entity_id)
WHERE (authority, entity_id) IN (SELECT (authority, entity_id) FROM periods WHERE covers)
   OR (authority, entity_id) NOT IN (SELECT (authority, entity_id) FROM periods)
