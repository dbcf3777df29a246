-- uses: entity_rows
SELECT u.fetch_id AS update_fetch_id, u.entity_pos AS update_entity_pos,
       v.fetch_id AS vehicle_fetch_id, v.entity_pos AS vehicle_entity_pos, u.authority,
       u.trip_update.trip.trip_id, u.fetched_at, u.trip_update.delay,
       v.vehicle.position.latitude, v.vehicle.position.longitude, v.vehicle.occupancy_status
FROM entity_rows u
JOIN entity_rows v
    ON v.authority = u.authority AND v.vehicle.trip.trip_id = u.trip_update.trip.trip_id
WHERE u.kind = 'trip_update' AND u.trip_update.trip.trip_id <> ''
  AND abs(epoch_us(u.fetched_at) - epoch_us(v.fetched_at)) <= 60000000
