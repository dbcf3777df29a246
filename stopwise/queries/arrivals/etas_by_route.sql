-- uses: prune_live_eta
SELECT route_id,
       row_number() OVER (
           PARTITION BY route_id ORDER BY eta, authority, entity_id, stop_sequence, stop_id
       ) AS place,
       route_short_name, authority, entity_id, trip_id, direction_id, stop_sequence, stop_id,
       stop_name, eta, delay_seconds
FROM prune_live_eta
WHERE route_id IS NOT NULL
