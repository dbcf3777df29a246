-- uses: stop_prediction_history, trip_zones, timed_calls
WITH last_word AS (
    SELECT h.authority, h.trip_id, h.service_date, c.stop_sequence, agency_id, route_id,
           direction_id, c.stop_id,
           timezone('UTC', timezone(time_zone, service_date + INTERVAL 12 HOUR))
               - INTERVAL 12 HOUR + to_seconds(c.arrives) AS scheduled_at,
           CASE WHEN h.arrival_time BETWEEN 1 AND 32536771199
                THEN make_timestamp(h.arrival_time * 1000000)
                ELSE scheduled_at + to_seconds(h.arrival_delay)
           END AS observed_at,
           date_diff('second', scheduled_at, observed_at) AS delay_seconds,
           trip_schedule_relationship NOT IN (3, 7) AND stop_schedule_relationship NOT IN (1, 2)
               AND observed_at <= fetched_at AS happened
    FROM stop_prediction_history h
    JOIN trip_zones USING (trip_id)
    JOIN timed_calls c ON c.trip_id = h.trip_id AND c.stop_sequence = h.stop_sequence
    WHERE service_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY authority, h.trip_id, service_date, h.stop_sequence
        ORDER BY fetched_at DESC, fetch_id DESC, entity_pos DESC, pos DESC) = 1
)
SELECT * EXCLUDE (happened) FROM last_word WHERE happened
