-- The entity of every row of the eight state tables.
-- uses: upsert_vehicle_positions, replace_carriages, upsert_trip_updates
-- uses: replace_stop_time_updates, upsert_alerts, replace_alert_periods
-- uses: replace_alert_selectors, replace_alert_translations
SELECT 'vehicle_positions' AS table_name, authority, entity_id FROM upsert_vehicle_positions
UNION ALL SELECT 'vehicle_carriage_details', authority, entity_id FROM replace_carriages
UNION ALL SELECT 'trip_updates', authority, entity_id FROM upsert_trip_updates
UNION ALL SELECT 'stop_time_updates', authority, entity_id FROM replace_stop_time_updates
UNION ALL SELECT 'alerts', authority, entity_id FROM upsert_alerts
UNION ALL SELECT 'alert_active_periods', authority, entity_id FROM replace_alert_periods
UNION ALL SELECT 'alert_informed_entities', authority, entity_id FROM replace_alert_selectors
UNION ALL SELECT 'alert_translations', authority, entity_id FROM replace_alert_translations
