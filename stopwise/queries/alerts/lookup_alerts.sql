-- uses: replace_alert_selectors, upsert_alerts
SELECT target_kind, target_id, authority, entity_id, count(*) AS selectors, effect, severity_level,
       header_text
FROM (
    SELECT authority, entity_id, unnest(['route', 'stop', 'trip']) AS target_kind,
           unnest([route_id, stop_id, trip_id]) AS target_id
    FROM replace_alert_selectors
)
JOIN upsert_alerts USING (authority, entity_id)
WHERE target_id IS NOT NULL
GROUP BY ALL
