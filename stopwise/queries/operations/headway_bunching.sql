-- uses: observed_arrivals
SELECT *, 2 * observed_gap < abs(planned_gap) AS bunched
FROM (
    SELECT authority, trip_id, service_date, stop_sequence, route_id, stop_id,
           lag(trip_id) OVER line AS previous_trip_id,
           date_diff('second', lag(observed_at) OVER line, observed_at) AS observed_gap,
           date_diff('second', lag(scheduled_at) OVER line, scheduled_at) AS planned_gap
    FROM observed_arrivals
    WHERE scheduled_at IS NOT NULL
    WINDOW line AS (
        PARTITION BY authority, agency_id, route_id, direction_id, stop_id, service_date
        ORDER BY observed_at, trip_id, stop_sequence)
)
WHERE previous_trip_id IS NOT NULL
