-- uses: lookup_alerts, upsert_vehicle_positions, upsert_trip_updates, replace_stop_time_updates
WITH findable AS (
    SELECT authority, 'stop' AS target_kind, stop_id AS target_id,
           'stop_time_updates' AS table_name, entity_id, pos, trip_id, vehicle_id, updated_at
    FROM replace_stop_time_updates JOIN upsert_trip_updates USING (authority, entity_id)
    UNION ALL
    SELECT authority, unnest(['route', 'trip']), unnest([route_id, trip_id]), 'vehicle_positions',
           entity_id, NULL, trip_id, vehicle_id, updated_at
    FROM upsert_vehicle_positions
    UNION ALL
    SELECT authority, unnest(['route', 'trip']), unnest([route_id, trip_id]), 'trip_updates',
           entity_id, NULL, trip_id, vehicle_id, updated_at
    FROM upsert_trip_updates
)
FROM findable SEMI JOIN lookup_alerts USING (authority, target_kind, target_id)
