-- uses: service_days, trip_zones, timed_calls
WITH runs AS (
    SELECT *, timezone('UTC', timezone(time_zone, service_date + INTERVAL 12 HOUR))
              - INTERVAL 12 HOUR AS day_start
    FROM trip_zones JOIN service_days USING (service_id)
    WHERE service_date BETWEEN DATE '2025-03-27' AND DATE '2025-04-02'
)
SELECT service_date, trip_id, stop_sequence, agency_id, route_id, direction_id, stop_id,
       day_start + to_seconds(arrives) AS arrives_at, day_start + to_seconds(departs) AS departs_at
FROM runs JOIN timed_calls USING (trip_id)
