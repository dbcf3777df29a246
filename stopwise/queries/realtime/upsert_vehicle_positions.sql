-- uses: current_vehicles
SELECT authority, entity_id, fetch_id AS last_fetch_id,
       nullif(v.vehicle.id, '') AS vehicle_id, nullif(v.vehicle.label, '') AS vehicle_label,
       nullif(v.trip.trip_id, '') AS trip_id, nullif(v.trip.route_id, '') AS route_id,
       coalesce(v.trip.direction_id, 0) AS direction_id,
       nullif(v.trip.start_time, '') AS start_time, nullif(v.trip.start_date, '') AS start_date,
       coalesce(v.trip.schedule_relationship, 0) AS schedule_relationship,
       if(v.position.latitude = 0, NULL, latitude) AS latitude,
       if(v.position.longitude = 0, NULL, longitude) AS longitude,
       nullif(v.position.bearing, 0) AS bearing, nullif(v.position.speed, 0) AS speed,
       nullif(v.position.odometer, 0) AS odometer,
       nullif(v.current_stop_sequence, 0) AS current_stop_sequence,
       nullif(v.stop_id, '') AS stop_id, coalesce(v.current_status, 2) AS current_status,
       coalesce(v.congestion_level, 0) AS congestion_level,
       coalesce(v.occupancy_status, 0) AS occupancy_status,
       nullif(v.occupancy_percentage, 0) AS occupancy_percentage,
       nullif(v.timestamp, 0) AS timestamp, fetched_at AS updated_at
FROM current_vehicles
