-- uses: listed_stops
SELECT authority, entity_id, pos,
       nullif(u.stop_sequence, 0) AS stop_sequence, nullif(u.stop_id, '') AS stop_id,
       if(u.arrival IS NULL, NULL, coalesce(u.arrival.delay, 0)) AS arrival_delay,
       if(u.arrival IS NULL, NULL, coalesce(u.arrival.time, 0)) AS arrival_time,
       if(u.arrival IS NULL, NULL, coalesce(u.arrival.uncertainty, 0)) AS arrival_uncertainty,
       NULL::BIGINT AS arrival_scheduled_time,
       if(u.departure IS NULL, NULL, coalesce(u.departure.delay, 0)) AS departure_delay,
       if(u.departure IS NULL, NULL, coalesce(u.departure.time, 0)) AS departure_time,
       if(u.departure IS NULL, NULL, coalesce(u.departure.uncertainty, 0)) AS departure_uncertainty,
       NULL::BIGINT AS departure_scheduled_time,
       coalesce(u.schedule_relationship, 0) AS schedule_relationship,
       NULL::VARCHAR AS stop_headsign, NULL::VARCHAR AS assigned_stop_id
FROM listed_stops
QUALIFY received = max(received) OVER (PARTITION BY authority, entity_id)
