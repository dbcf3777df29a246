-- The vehicle rows that name their vehicle and have a usable time.
-- uses: entity_rows
SELECT authority, v.vehicle.id AS vehicle_id, make_timestamp(v.timestamp * 1000000) AS reported_at,
       fetch_id, nullif(v.trip.trip_id, '') AS trip_id, nullif(v.trip.route_id, '') AS route_id,
       service_date,
       if(located, v.position.latitude, NULL) AS latitude,
       if(located, v.position.longitude, NULL) AS longitude,
       v.position.speed, v.current_stop_sequence, nullif(v.stop_id, '') AS stop_id,
       v.occupancy_status, v.occupancy_percentage, v.position.bearing, received
FROM (
    SELECT *, vehicle AS v,
           abs(vehicle.position.latitude) <= 90 AND abs(vehicle.position.longitude) <= 180
           AND NOT (vehicle.position.latitude = 0 AND vehicle.position.longitude = 0) AS located
    FROM entity_rows
)
WHERE v.vehicle.id <> '' AND v.timestamp BETWEEN 1 AND 32536771199
