WITH calls AS (
    SELECT trip_id, count(*) AS calls,
           first(stop_name ORDER BY stop_sequence) AS first_stop_name,
           first(departure_time ORDER BY stop_sequence) AS first_departure,
           last(arrival_time ORDER BY stop_sequence) AS last_arrival
    FROM stop_times LEFT JOIN stops USING (stop_id)
    GROUP BY ALL
)
SELECT trip_id, t.agency_id, t.route_id, service_id, trip_headsign, route_long_name,
       coalesce(calls, 0) AS calls, first_stop_name, first_departure, last_arrival,
       (SELECT count(*) FROM shapes s WHERE s.agency_id = t.agency_id AND s.shape_id = t.shape_id)
           AS shape_points
FROM trips t
LEFT JOIN routes USING (route_id, agency_id)
LEFT JOIN calls USING (trip_id)
