-- uses: lookup_alerts
FROM (
    SELECT c.trip_id, stop_sequence, stop_id, departure_time, agency_id, route_id, service_id,
           EXISTS (FROM lookup_alerts WHERE target_kind = 'trip' AND target_id = c.trip_id) by_trip,
           EXISTS (FROM lookup_alerts WHERE target_kind = 'stop' AND target_id = stop_id) by_stop,
           EXISTS (FROM lookup_alerts WHERE target_kind = 'route' AND target_id = route_id) by_route
    FROM stop_times c LEFT JOIN trips USING (trip_id)
)
WHERE by_trip OR by_stop OR by_route
