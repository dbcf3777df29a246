-- Every element `u` of every trip update's stop list, with its place `pos`.
-- uses: entity_rows
SELECT authority, entity_id, fetch_id, entity_pos, fetched_at, received, service_date,
       trip_update.trip, unnest(trip_update.stop_time_update) AS u,
       (generate_subscripts(trip_update.stop_time_update, 1) - 1)::INTEGER AS pos
FROM entity_rows
WHERE kind = 'trip_update'
