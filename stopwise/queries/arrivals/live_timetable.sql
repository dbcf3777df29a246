-- uses: dated_timetable, match_trip_runs, entity_rows, listed_stops, affected_calls
WITH updates AS (
    SELECT fetch_id, entity_pos, u.stop_sequence AS listed_sequence, u FROM listed_stops
    QUALIFY pos = max(pos) OVER (PARTITION BY fetch_id, entity_pos, u.stop_sequence)
), calls AS (
    SELECT c.*, r.canceled, e.trip_update.delay AS trip_delay,
           u.schedule_relationship IS NOT DISTINCT FROM 1 AS skipped,
           u IS NOT NULL AND NOT skipped AS sets_delay,
           CASE WHEN u.schedule_relationship = 2 THEN NULL
                ELSE coalesce(
                    if(u.arrival.time BETWEEN 1 AND 32536771199, u.arrival.time, NULL)
                        - epoch(arrives_at)::BIGINT,
                    u.arrival.delay, u.departure.delay)
           END AS own_delay
    FROM dated_timetable c
    LEFT JOIN match_trip_runs r ON r.trip_id = c.trip_id AND r.service_date = c.service_date
    LEFT JOIN entity_rows e ON e.fetch_id = r.fetch_id AND e.entity_pos = r.entity_pos
    LEFT JOIN updates s ON s.fetch_id = r.fetch_id AND s.entity_pos = r.entity_pos
        AND listed_sequence = c.stop_sequence
), closures AS (
    SELECT DISTINCT service_date, trip_id, stop_sequence, true AS closed
    FROM affected_calls WHERE effect = 1
)
SELECT c.service_date, c.trip_id, c.stop_sequence, c.stop_id,
       CASE WHEN c.canceled THEN 'canceled' WHEN c.skipped THEN 'skipped'
            WHEN closed THEN 'closed' ELSE 'served' END AS status,
       CASE WHEN NOT c.canceled THEN if(setter.sets_delay, setter.own_delay, c.trip_delay)
       END AS delay_seconds,
       c.arrives_at + to_seconds(coalesce(delay_seconds, 0)) AS arrives_at,
       c.departs_at + to_seconds(coalesce(delay_seconds, 0)) AS departs_at
FROM (FROM calls LEFT JOIN closures USING (service_date, trip_id, stop_sequence)) c
ASOF LEFT JOIN (FROM calls WHERE sets_delay) setter USING (service_date, trip_id, stop_sequence)
