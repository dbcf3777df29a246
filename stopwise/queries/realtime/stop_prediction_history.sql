-- uses: listed_stops
SELECT fetch_id, entity_pos, pos, authority, fetched_at, nullif(trip.trip_id, '') AS trip_id,
       service_date, coalesce(trip.schedule_relationship, 0) AS trip_schedule_relationship,
       u.stop_sequence, nullif(u.stop_id, '') AS stop_id,
       coalesce(u.schedule_relationship, 0) AS stop_schedule_relationship,
       u.arrival.delay AS arrival_delay, u.arrival.time AS arrival_time,
       u.arrival.uncertainty AS arrival_uncertainty,
       u.arrival.scheduled_time AS arrival_scheduled_time,
       u.departure.delay AS departure_delay, u.departure.time AS departure_time,
       u.departure.uncertainty AS departure_uncertainty,
       u.departure.scheduled_time AS departure_scheduled_time,
       nullif(u.stop_time_properties.assigned_stop_id, '') AS assigned_stop_id,
       nullif(u.stop_time_properties.stop_headsign, '') AS stop_headsign
FROM listed_stops
