-- uses: prune_live_eta
SELECT stop_id,
       row_number() OVER (
           PARTITION BY stop_id ORDER BY eta, authority, entity_id, stop_sequence
       )::INTEGER AS place,
       stop_name, authority, entity_id, stop_sequence, trip_id, route_short_name, trip_headsign,
       eta, eta_source, delay_seconds, occupancy_status
FROM prune_live_eta
QUALIFY place <= 5
