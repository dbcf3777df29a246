-- uses: prune_live_eta
SELECT trip_id,
       row_number() OVER (
           PARTITION BY trip_id ORDER BY eta, authority, entity_id, stop_sequence, stop_id
       ) AS place,
       authority, entity_id, start_date, stop_sequence, stop_id, stop_name, scheduled_arrival, eta,
       vehicle_lat, vehicle_lon
FROM prune_live_eta
WHERE trip_id IS NOT NULL
