-- uses: last_entity_rows, listed_stops, timed_calls, trip_zones
WITH updates AS (
    SELECT authority, entity_id, u.stop_sequence, u
    FROM (
        FROM listed_stops QUALIFY received = max(received) OVER (PARTITION BY authority, entity_id)
    )
    QUALIFY pos = max(pos) OVER (PARTITION BY authority, entity_id, u.stop_sequence)
), calls AS (
    SELECT authority, entity_id, c.stop_sequence, c.trip_id, c.stop_id,
           trip_update.delay AS trip_delay,
           epoch(timezone(coalesce(time_zone, 'UTC'), service_date + INTERVAL 12 HOUR))::BIGINT
               - 43200 + arrives AS scheduled
    FROM last_entity_rows
    JOIN timed_calls c ON c.trip_id = nullif(trip_update.trip.trip_id, '')
    LEFT JOIN trip_zones z ON z.trip_id = c.trip_id
    WHERE kind = 'trip_update' AND service_date IS NOT NULL
      AND coalesce(trip_update.trip.schedule_relationship, 0) NOT IN (3, 7)
), matched AS (
    SELECT calls.*, u IS NULL AS carried,
           CASE WHEN u.schedule_relationship = 2 THEN NULL
                ELSE coalesce(
                    if(u.arrival.time BETWEEN 1 AND 32536771199, u.arrival.time, NULL) - scheduled,
                    u.arrival.delay, u.departure.delay)
           END AS own_delay
    FROM calls LEFT JOIN updates USING (authority, entity_id, stop_sequence)
    WHERE u.schedule_relationship IS DISTINCT FROM 1
)
SELECT c.authority, c.entity_id, c.stop_sequence, c.trip_id, c.stop_id,
       make_timestamp(c.scheduled * 1000000) AS scheduled_at,
       if(setter.entity_id IS NULL, c.trip_delay, setter.own_delay) AS delay_seconds,
       make_timestamp((c.scheduled + delay_seconds) * 1000000) AS eta, c.carried
FROM matched c
ASOF LEFT JOIN (FROM matched WHERE NOT carried) setter USING (authority, entity_id, stop_sequence)
