-- uses: last_entity_rows
SELECT authority, entity_id, fetch_id AS last_fetch_id,
       nullif(t.trip.trip_id, '') AS trip_id, nullif(t.trip.route_id, '') AS route_id,
       coalesce(t.trip.direction_id, 0) AS direction_id,
       nullif(t.trip.start_time, '') AS start_time, nullif(t.trip.start_date, '') AS start_date,
       coalesce(t.trip.schedule_relationship, 0) AS schedule_relationship,
       nullif(t.vehicle.id, '') AS vehicle_id, nullif(t.vehicle.label, '') AS vehicle_label,
       nullif(t.timestamp, 0) AS timestamp, nullif(t.delay, 0) AS delay, fetched_at AS updated_at
FROM (SELECT *, trip_update AS t FROM last_entity_rows WHERE kind = 'trip_update')
