-- uses: dated_timetable, observed_arrivals
WITH calls AS (
    SELECT c.*, pickup_type, drop_off_type, delay
    FROM dated_timetable c
    JOIN stop_times USING (trip_id, stop_sequence)
    LEFT JOIN (
        SELECT service_date, trip_id, stop_sequence, arg_min(delay_seconds, authority) AS delay
        FROM observed_arrivals WHERE delay_seconds IS NOT NULL GROUP BY ALL
    ) USING (service_date, trip_id, stop_sequence)
), connections AS (
    SELECT a.stop_id, a.agency_id AS from_agency_id, a.route_id AS from_route_id,
           d.agency_id AS to_agency_id, d.route_id AS to_route_id,
           date_diff('second', a.arrives_at, d.departs_at) AS gap, gap + d.delay - a.delay AS wait
    FROM calls a JOIN calls d ON d.stop_id = a.stop_id
    WHERE a.drop_off_type IS DISTINCT FROM 1 AND d.pickup_type IS DISTINCT FROM 1
      AND (a.agency_id <> d.agency_id OR a.route_id <> d.route_id) AND gap BETWEEN 120 AND 1800
    QUALIFY row_number() OVER (
        PARTITION BY a.service_date, a.trip_id, a.stop_sequence,
                     d.agency_id, d.route_id, d.direction_id
        ORDER BY d.departs_at, d.service_date, d.trip_id, d.stop_sequence) = 1
)
SELECT * EXCLUDE (gap, wait), count(*) AS planned, count(wait) AS measured,
       count(*) FILTER (wait < 0) AS missed, avg(wait) FILTER (wait >= 0) AS mean_wait_seconds
FROM connections
GROUP BY ALL
